"""What follows from the surveys that were sent: who got none and why, who got too many, and whose date was wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.feed import drop_public, override_consent, overwrite_dates
from ..operators.masters import eligible_sales, with_buyer
from ..schemas import PRIVATE_TYPE, STATE_COLUMN
from ..sources.staging import staged
from .reconcile import ReconcileResult

CONTACT_DAYS = 30


def missing_surveys(result: ReconcileResult, feed: DataFrame, backlog: DataFrame, register: DataFrame,
                    vehicles: DataFrame) -> DataFrame:
    """(vin, handed_over_on, reason) of private vehicles handed over whose buyer was never sent a survey.

    A vin is left out if a run sent it or an earlier run closed it. Every side is reduced to one row per vin
    before the joins. ``register`` has ``arrived_on``; entries after the last run don't count.
    """
    sales = eligible_sales(vehicles).where(F.col("handover_at").isNotNull() & (F.col("service_type") == "PAR"))
    sales = sales.groupBy("vin").agg(F.to_date(F.min("handover_at")).alias("handed_over_on"))
    private = F.coalesce(F.col("vehicle_type") == PRIVATE_TYPE, F.lit(False)).alias("private")
    received = feed.select("vin", private, F.lit(False).alias("served")).unionByName(
        backlog.select("vin", private, F.col(STATE_COLUMN).alias("served"))).groupBy("vin").agg(
        F.max("private").alias("private"), F.max("served").alias("served"))
    last = result.runs.agg(F.max("run_date")).first()[0]
    delivered = register.where(F.col("delivered_on").isNotNull() & (F.col("arrived_on") <= F.lit(last))).select(
        "vin", F.lit(True).alias("delivered")).distinct()
    reason = (F.when(F.col("private").isNull(), "not_received").when(~F.col("private"), "not_private")
              .when(F.col("delivered").isNull(), "not_delivered").otherwise("outside_lookback"))
    unsent = sales.join(result.output.select("vin").distinct(), "vin", "left_anti")
    return (unsent.join(received, "vin", "left").where(~F.coalesce("served", F.lit(False)))
            .join(delivered, "vin", "left").select("vin", "handed_over_on", reason.alias("reason")))


def contact_frequency(result: ReconcileResult, vehicles: DataFrame, customers: DataFrame, clusters: DataFrame,
                      days: int = CONTACT_DAYS) -> DataFrame:
    """(cluster_id, vehicles, surveys, most_in_30_days) of each person or company that was sent a survey.

    A survey is a vin sent by a run. ``clusters`` has the cluster of each customer code. Surveys are counted
    per day before the window looks back, so even a fleet owner has no more rows there than the calendar.
    """
    surveys = result.output.select("vin", "run_idx").distinct().join(result.runs, "run_idx").select("vin", "run_date").distinct()
    buyers = with_buyer(eligible_sales(vehicles).select("vin", "customer_id", "id_type").distinct(), customers, ["customer_code"])
    owners = buyers.select("vin", "customer_code").distinct().join(clusters, "customer_code").select("vin", "cluster_id").distinct()
    sent = staged(surveys.join(owners, "vin"), "surveys")
    daily = sent.groupBy("cluster_id", "run_date").agg(F.count("*").alias("n"))
    span = Window.partitionBy("cluster_id").orderBy(F.unix_date("run_date")).rangeBetween(1 - days, 0)
    busiest = daily.withColumn("recent", F.sum("n").over(span)).groupBy("cluster_id").agg(
        F.sum("n").alias("surveys"), F.max("recent").alias("most_in_30_days"))
    owned = sent.select("cluster_id", "vin").distinct().groupBy("cluster_id").agg(F.count("*").alias("vehicles"))
    return owned.join(busiest, "cluster_id").select("cluster_id", "vehicles", "surveys", "most_in_30_days")


def date_corrections(result: ReconcileResult) -> DataFrame:
    """The rows to send again because the register has a new delivery date for them, with ``run_date``.

    ``result`` has a register that arrives over time. A run sends a vin with every date known by then. A date
    that arrives after the vin's first run is due at once, unless that very run sends the vin anyway. The
    correction repeats the vin's rows of the latest run that sent any. Resent rows keep their dates and
    play no part.
    """
    sent = staged(override_consent(drop_public(result.confirmed)), "sent-rows")
    sendings = sent.select("vin", "run_idx").distinct()
    first = sendings.groupBy("vin").agg(F.min("run_idx").alias("first_idx"))
    dates = result.deliveries.where(F.col("delivered_on").isNotNull()).join(first, "vin").where(
        F.col("known_idx") > F.col("first_idx")).select("vin", "delivered_on", "known_idx")
    due = dates.join(sendings.withColumnRenamed("run_idx", "known_idx"), ["vin", "known_idx"], "left_anti")
    latest = due.join(sendings, "vin").where(F.col("run_idx") < F.col("known_idx")).groupBy(
        "vin", "delivered_on", "known_idx").agg(F.max("run_idx").alias("sent_idx"))
    rows = sent.withColumnRenamed("run_idx", "sent_idx")
    again = overwrite_dates(rows, latest.withColumnRenamed("sent_idx", "latest_idx"), known=F.col("sent_idx") == F.col("latest_idx"),
                            keep=("known_idx",))
    return again.withColumnRenamed("known_idx", "run_idx").join(result.runs, "run_idx").select("run_date", *result.columns).distinct()
