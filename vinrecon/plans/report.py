"""The 19-column audit sheet of a run: the customer record of each vin the run touched, with its
register date, delivery status and whether the run changed its survey consent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vehicle import ISO_DAY_FORMAT
from ..operators.sets import append
from ..operators.skew import join_hot_values
from ..sources.staging import staged
from ..sources.tables import MasterTables
from .profile import profile_rows
from .reconcile import ReconcileResult
from .records import RECORD_COLUMNS, vehicle_records

# Column headings of the audit sheet, in order, as its readers know them.
REPORT_HEADINGS: tuple[str, ...] = (
    "N° Identificación",
    "Nombre Cliente",
    "Apellido Cliente",
    "Correo Extranet",
    "Vin",
    "Tipo Servicio",
    "Código BIR",
    "Concesionario",
    "Fecha de entrega Extranet",
    "Razón",
    "Acuerdo Email",
    "Acuerdo Cod Postal",
    "Acuerto Telefono",
    "Acuerto SMS",
    "Tipo Persona",
    "Describción Política",
    "Fecha de entrega DDA",
    "Entrega_dda",
    "Cambio HO",
)

# Stands in for a missing hand-over date in the sheet.
NO_DATE = "1900-01-01"

# The vin that all vehicles not yet handed over share.
NO_VIN = " "

RUN_REPORT_COLUMNS: tuple[str, ...] = ("run_date", *RECORD_COLUMNS, "register_date", "status", "consent_changed")


def _blank(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def report_details(profile: DataFrame) -> DataFrame:
    """The 16 detail columns of each record.

    Missing values become ``''`` except in the customer id, vin and service type; a missing
    hand-over date shows as 1900-01-01.
    """
    return profile.select(
        "customer_id",
        _blank("given_name").alias("given_name"),
        _blank("family_name").alias("family_name"),
        _blank("email").alias("email"),
        "vin",
        "service_type",
        _blank("dealer_code").alias("dealer_code"),
        _blank("showroom_name").alias("showroom_name"),
        F.coalesce(F.date_format("handover_date", ISO_DAY_FORMAT), F.lit(NO_DATE)).alias("handover_date"),
        _blank("order_reason").alias("order_reason"),
        _blank("consent_email").alias("consent_email"),
        _blank("consent_post").alias("consent_post"),
        _blank("consent_phone").alias("consent_phone"),
        _blank("consent_sms").alias("consent_sms"),
        _blank("client_type").alias("client_type"),
        _blank("policy_text").alias("policy_text"),
    )


def audit_report(masters: MasterTables, deliveries: DataFrame, statuses: DataFrame, changed_vins: DataFrame) -> DataFrame:
    """The audit sheet for the vins of ``statuses`` (vin, status).

    Master data is the left side: a vin unknown to the masters, blocked or excluded gets no row,
    and a record of a vehicle not yet handed over has a blank vin and so no status.

    Register dates, statuses and the change mark are brought together per vin first, so the records meet them
    in one join. A missing register date shows as ``''``.
    """
    register_date = F.coalesce(F.date_format("delivered_on", ISO_DAY_FORMAT), F.lit(""))
    known = append(deliveries.select("vin", register_date.alias("register_date")), statuses.select("vin", "status"),
                   changed_vins.select("vin", F.lit("Si").alias("_changed")))
    vins = known.groupBy("vin").agg(F.collect_set("register_date").alias("_dates"), F.collect_set("status").alias("_statuses"),
                                    F.max("_changed").alias("_changed"))
    details = join_hot_values(report_details(profile_rows(masters, keys=statuses)), vins, "vin", "left", hot_values=(NO_VIN,))
    dates = F.when(F.size("_dates") > 0, F.col("_dates")).otherwise(F.array(F.lit("")))
    sheet = (details.withColumn("_changed", F.coalesce("_changed", F.lit("No")))
             .withColumn("register_date", F.explode(dates)).withColumn("status", F.explode_outer("_statuses"))
             .drop("_dates", "_statuses").distinct())
    ordered = [
        "customer_id", "given_name", "family_name", "email", "vin", "service_type", "dealer_code", "showroom_name",
        "handover_date", "order_reason", "consent_email", "consent_post", "consent_phone", "consent_sms",
        "client_type", "policy_text", "register_date", "status", "_changed",
    ]
    return sheet.select(*[F.col(c).alias(h) for c, h in zip(ordered, REPORT_HEADINGS)])


def run_reports(masters: MasterTables, result: ReconcileResult) -> DataFrame:
    """The audit report of every run of ``result``, whose runs close what they report.

    Each run covers the vehicle records of the vins it gave a status. Register dates (those the run knew),
    statuses and the change mark are looked up by the vin that the record shows, in one join.
    """
    statuses = staged(result.run_statuses(), "statuses")
    records = vehicle_records(masters, statuses)
    covered = statuses.select("run_idx", F.col("vin").alias("sale_vin")).distinct().join(records, "sale_vin")
    entries = result.deliveries if "known_idx" in result.deliveries.columns else result.deliveries.withColumn("known_idx", F.lit(0))
    facts = append(
        entries.select("vin", F.struct("delivered_on", "known_idx").alias("entry")),
        statuses.select("vin", F.struct("run_idx", "status").alias("state")),
        result.run_changes().select("vin", F.col("run_idx").alias("changed_idx")),
    ).groupBy("vin").agg(F.collect_set("entry").alias("_entries"), F.collect_set("state").alias("_states"),
                         F.collect_set("changed_idx").alias("_changes"))
    rows = join_hot_values(covered.drop("sale_vin"), facts, "vin", "left", hot_values=(NO_VIN,))
    known = F.filter("_entries", lambda e: e["known_idx"] <= F.col("run_idx"))
    dates = F.transform(known, lambda e: F.coalesce(F.date_format(e["delivered_on"], ISO_DAY_FORMAT), F.lit("")))
    given = F.filter("_states", lambda s: s["run_idx"] == F.col("run_idx"))["status"]
    changed = F.coalesce(F.array_contains("_changes", F.col("run_idx")), F.lit(False))
    return (rows.withColumn("register_date", F.explode(F.when(F.size(dates) > 0, dates).otherwise(F.array(F.lit("")))))
            .withColumn("status", F.explode_outer(given))
            .withColumn("consent_changed", F.when(changed, F.lit("Si")).otherwise(F.lit("No")))
            .join(result.runs, "run_idx").select(*RUN_REPORT_COLUMNS).distinct())
