"""The report's customer and vehicle record of each vehicle row, now and over time.

A vehicle row has a record if its vin has an eligible sale of a listed buyer and model and is not
excluded, and its own buyer, the buyer's city and department, and its own model are listed. The e-mail may
come from any such sale of the vin.

Over time a vehicle is sold, handed over or excluded. The days on which a record holds follow from these
dates alone, so its history is computed at once, not day by day. A :class:`RecordStore` keeps that history
and rebuilds only vehicles with a change since it was last brought up to date.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions import as_date, client_type, decode_opt_in, family_name, gated_vin, given_name
from ..operators.masters import (
    contact_emails,
    eligible_sales,
    end_customer_emails,
    exclude_keys,
    known_city_customers,
    with_best_email,
    with_buyer,
    with_policy,
    with_showroom,
)
from ..sources.staging import staged
from ..sources.tables import MasterTables
from .daily import StateStore

RECORD_COLUMNS: tuple[str, ...] = (
    "customer_id", "given_name", "family_name", "email", "vin", "service_type", "bir_code", "showroom_name",
    "delivery_date", "order_reason", "consent_email", "consent_post", "consent_phone", "consent_sms",
    "client_type", "policy_text",
)
NO_DAY = date(1900, 1, 1)
_FIRST_DAY, _LAST_DAY = date(1000, 1, 1), date(9999, 12, 31)


def _sale_emails(masters: MasterTables, vehicles: DataFrame) -> DataFrame:
    """(vin, email, since): the contact e-mails of each vin's eligible sales, with the day of the first such sale."""
    sales = eligible_sales(vehicles).join(masters.vehicle_models, "model_code", "left_semi")
    buyers = with_buyer(sales.select("vin", "customer_id", "id_type", as_date("sold_at").alias("since")).distinct(),
                        masters.customers, ["email"])
    found = with_best_email(buyers, contact_emails(masters.corporate_sales, masters.corporate_contacts),
                            end_customer_emails(masters.corporate_sales, masters.customers))
    return found.groupBy("vin", F.col("best_email").alias("contact")).agg(F.min("since").alias("since"))


def _records(masters: MasterTables, vehicles: DataFrame, emails: DataFrame, *more: str) -> DataFrame:
    """(sale_vin, record columns, ``more`` columns) of each vehicle row with each e-mail of its vin."""
    buyers = known_city_customers(masters.customers, masters.cities, masters.departments).select(
        "customer_id", "id_type", "name", "surname", "person_type", "opt_in")
    rows = with_buyer(vehicles.join(masters.vehicle_models, "model_code", "left_semi"), buyers).join(emails, "vin")
    rows = with_policy(rows, masters.fleet_policies)
    if masters.showrooms is not None:
        rows = with_showroom(rows, masters.showrooms)
    else:
        rows = rows.withColumns({"bir_code": F.col("dealer_code"), "showroom_name": F.lit(None).cast("string")})
    text = lambda c: F.coalesce(c, F.lit(""))
    consent = text(decode_opt_in("opt_in"))
    return rows.select(
        F.col("vin").alias("sale_vin"), text(F.col("customer_id")).alias("customer_id"),
        text(given_name("name", "surname")).alias("given_name"), text(family_name("name", "surname")).alias("family_name"),
        text(F.col("contact")).alias("email"), text(gated_vin("vin", "handover_at")).alias("vin"), "service_type",
        text(F.col("bir_code")).alias("bir_code"), text(F.col("showroom_name")).alias("showroom_name"),
        F.coalesce(as_date("handover_at"), F.lit(NO_DAY)).alias("delivery_date"), text(F.col("order_reason")).alias("order_reason"),
        *[consent.alias(f"consent_{channel}") for channel in ("email", "post", "phone", "sms")],
        text(client_type("name", "surname", "person_type")).alias("client_type"), text(F.col("policy_text")).alias("policy_text"),
        *more)


def vehicle_records(masters: MasterTables, vins: DataFrame) -> DataFrame:
    """Distinct (sale_vin, record columns) of the vehicles whose vin is in ``vins``."""
    vehicles = exclude_keys(masters.vehicles.join(vins.select("vin").distinct(), "vin", "left_semi"), masters.excluded_vins)
    return _records(masters, vehicles, _sale_emails(masters, vehicles).drop("since")).distinct()


def record_history(masters: MasterTables) -> DataFrame:
    """(sale_vin, record columns, valid_from, valid_to): the unbroken spans of days on which each record holds.

    A row counts from its sale on, or always without a date of sale; it counts as handed over from that day
    on; a vin has no records from its exclusion on. ``valid_to`` is null for records that still hold.
    """
    day = lambda d: F.lit(d).cast("date")
    vehicles = masters.vehicles.distinct()
    excluded = masters.excluded_vins.groupBy("vin").agg(F.min(as_date("added_at")).alias("excluded_on"))
    handed = F.coalesce(as_date("handover_at"), day(_LAST_DAY))
    state = lambda handover, start, end: F.struct(handover.alias("handover_at"), start.alias("start"), end.alias("end"))
    states = F.array(state(F.lit(None).cast("timestamp_ntz"), day(_FIRST_DAY), F.date_sub(handed, 1)),
                     state(F.col("handover_at").cast("timestamp_ntz"), handed, day(_LAST_DAY)))
    columns = [c for c in vehicles.columns if c != "handover_at"]
    stages = vehicles.join(excluded, "vin", "left").select(
        *columns, "excluded_on", F.explode(states).alias("state")).select(*columns, "excluded_on", "state.*")
    open_end = F.when(F.col("end") >= F.date_sub(day(_LAST_DAY), 1), day(_LAST_DAY)).otherwise(F.col("end"))
    first = F.greatest("start", "since", F.coalesce(as_date("sold_at"), day(_FIRST_DAY))).alias("valid_from")
    last = F.least(open_end, F.coalesce(F.date_sub("excluded_on", 1), day(_LAST_DAY))).alias("valid_to")
    held = _records(masters, stages, _sale_emails(masters, vehicles), first, last).where("valid_from <= valid_to")
    return _joined_spans(held, ["sale_vin", *RECORD_COLUMNS]).withColumn(
        "valid_to", F.nullif("valid_to", day(_LAST_DAY)))


def _joined_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """Spans of days that overlap or adjoin become one, per ``key``."""
    order = Window.partitionBy(*key).orderBy("valid_from", "valid_to")
    before = F.max("valid_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # The last day has no day after it.
    new = F.coalesce(F.date_sub("valid_from", 1) > before, F.lit(True)).cast("int")
    numbered = spans.withColumn("_new", new).withColumn("_span", F.sum("_new").over(order))
    return numbered.groupBy(*key, "_span").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).drop("_span")


def masters_on(masters: MasterTables, day: date) -> MasterTables:
    """The master tables as they stood on ``day``: later sales, hand-overs and exclusions are not known yet."""
    known = lambda c: F.coalesce(as_date(c) <= F.lit(day), F.lit(True))
    vehicles = masters.vehicles.where(known("sold_at")).withColumn(
        "handover_at", F.when(known("handover_at"), F.col("handover_at")))
    return replace(masters, vehicles=vehicles, excluded_vins=masters.excluded_vins.where(known("added_at")))


@dataclass(frozen=True)
class RecordStore:
    """The record history on shared storage, in one generation per update; a vin's newest one counts.

    Customers, corporate sales and the catalogues have no dates. Once they change, start a new store.
    """

    spark: SparkSession
    root: str

    def update(self, masters: MasterTables, day: date) -> None:
        """Bring the history up to ``day``, rebuilding only vins with a sale, hand-over or exclusion since."""
        store = StateStore(self.spark, self.root)
        before = store.latest()
        now = masters_on(masters, day)
        if before is not None:
            since = F.lit(date.fromisoformat(before["day"]))
            changed = staged(
                now.vehicles.where((as_date("sold_at") > since) | (as_date("handover_at") > since)).select("vin")
                .unionByName(now.excluded_vins.where(as_date("added_at") > since).select("vin")).distinct(), "changed-vins")
            now = replace(now, vehicles=now.vehicles.join(changed, "vin", "left_semi"))
        number = before["number"] + 1 if before else 0
        spans = record_history(now)
        spans.write.mode("overwrite").parquet(f"{self.root}/spans/update={number}")
        if before is not None:  # a vin whose records are all gone replaces its older ones too
            changed.withColumnRenamed("vin", "sale_vin").write.mode("overwrite").parquet(f"{self.root}/changed/update={number}")
        store.commit(f"update-{number:06d}", {"number": number, "day": day.isoformat(), "schema": spans.schema.jsonValue()})

    def read(self) -> DataFrame:
        """The history as of the last update."""
        last = StateStore(self.spark, self.root).latest()
        done = F.col("update") <= last["number"]
        number = StructField("update", IntegerType())
        schema = StructType.fromJson(last["schema"])
        spans = self.spark.read.schema(StructType([*schema, number])).parquet(f"{self.root}/spans").where(done)
        if last["number"] == 0:
            return spans.select(*schema.names)
        changed = self.spark.read.schema(StructType([StructField("sale_vin", schema["sale_vin"].dataType), number])).parquet(
            f"{self.root}/changed").where(done)
        newest = changed.groupBy("sale_vin").agg(F.max("update").alias("_newest"))
        return spans.join(newest, "sale_vin", "left").where(
            F.col("update") >= F.coalesce("_newest", F.lit(0))).select(*schema.names)
