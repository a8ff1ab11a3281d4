"""Data-quality and monitoring operators over the feed, the register and the masters.

Every operator is a grouping with map-side partial aggregation, so a hot key (the blank vin, a
dominant dealer) is combined inside each task before the shuffle and never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clean_mobile, is_blank, is_day_text, override_condition
from ..schemas import FEED_COLUMNS
from ..sources.feed_csv import file_date
from .skew import flag_match


def repeated_rows_per_key(raw_feed: DataFrame, key_expr, key: str = "vin") -> DataFrame:
    """Per key, rows that exactly repeat another row in every column (nulls equal): rows minus distinct rows."""
    groups = raw_feed.groupBy(*raw_feed.columns).count().where(F.col("count") > 1)
    return groups.groupBy(key_expr.alias(key)).agg(F.sum(F.col("count") - 1).cast("bigint").alias("repeated_rows"))


def key_conflicts(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Non-blank vins sent with more than one distinct content: rows, distinct rows and files."""
    rows = feed.where(F.col("vin") != "")
    combos = rows.groupBy(*columns).count().groupBy("vin").agg(
        F.sum("count").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("distinct_rows") > 1)
    files = rows.select("vin", "source_file").distinct().groupBy("vin").agg(F.count(F.lit(1)).alias("files"))
    return combos.join(files, "vin").select("vin", "rows", "distinct_rows", "files")


def register_conflicts(deliveries: DataFrame) -> DataFrame:
    """Vins registered with more than one distinct delivery date."""
    return (
        deliveries.where(F.col("delivered_on").isNotNull())
        .groupBy("vin")
        .agg(F.countDistinct("delivered_on").alias("dates"), F.min("delivered_on").alias("first_date"),
             F.max("delivered_on").alias("last_date"))
        .where(F.col("dates") > 1)
    )


def keys_without_master(feed: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Non-blank feed vins unknown to the vehicle master, with their feed row counts."""
    return (
        feed.where(F.col("vin") != "").select("vin")
        .join(vehicles.select("vin").distinct(), "vin", "left_anti")
        .groupBy("vin").agg(F.count(F.lit(1)).alias("feed_rows"))
    )


def sale_delivery_pairs(vehicles: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(model_code, lag) per sold vehicle row and dated register row of its vin; lag in days."""
    sold = vehicles.where(F.col("sold_at").isNotNull()).select("vin", "model_code", F.to_date("sold_at").alias("sold_on"))
    dated = deliveries.where(F.col("delivered_on").isNotNull()).select("vin", "delivered_on")
    return sold.join(dated, "vin").select("model_code", F.datediff("delivered_on", "sold_on").alias("lag"))


def lag_by_model(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("model_code").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("lag").alias("avg_lag"),
        F.min("lag").cast("int").alias("min_lag"), F.max("lag").cast("int").alias("max_lag"),
    )


def lag_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the lag per model, within ``1/accuracy`` of the rank."""
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return pairs.groupBy("model_code").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "model_code", "pairs", F.col("q")[0].cast("double").alias("p50_lag"), F.col("q")[1].cast("double").alias("p90_lag")
    )


def match_rate_per_file(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per feed file: rows, rows whose vin is in the register, and their share."""
    flagged = flag_match(feed.select("source_file", "vin"), deliveries, "_hit")
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_hit"), 1)).alias("delivered_rows")
    ).withColumn("match_rate", F.col("delivered_rows") / F.col("rows"))


def consent_per_dealer(feed: DataFrame) -> DataFrame:
    """Per selling dealer: rows, survey refusals and rows the consent override changes."""
    return feed.groupBy("selling_dealer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("survey_consent") == "N", 1)).alias("survey_refusals"),
        F.count(F.when(override_condition(), 1)).alias("overridden"),
    )


def distinct_keys_per_dealer(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per selling dealer: rows and an estimate of its distinct non-blank vins (HyperLogLog++)."""
    return feed.groupBy("selling_dealer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(F.col("vin") != "", F.col("vin")), rsd).cast("double").alias("approx_vins"),
    )


def contact_quality_per_city(customers: DataFrame) -> DataFrame:
    """Per city: customers, those with an e-mail and those with a ten-digit mobile."""
    return customers.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(~is_blank("email"), 1)).alias("with_email"),
        F.count(F.when(F.length(clean_mobile("mobile")) == 10, 1)).alias("with_mobile"),
    )


def duplicate_codes(customers: DataFrame, key: str = "customer_code") -> DataFrame:
    """Codes recorded more than once: rows, distinct whole rows and distinct non-null e-mails."""
    per_row = customers.groupBy(*customers.columns).count()
    return (
        per_row.groupBy(key)
        .agg(F.sum("count").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
             F.countDistinct("email").alias("emails"))
        .where(F.col("rows") > 1)
    )


def late_rows(feed: DataFrame, min_days: int = 30) -> DataFrame:
    """Feed rows whose valid-from date is more than ``min_days`` before the date of their file."""
    valid = F.when(is_day_text("valid_from"), F.try_to_date(F.col("valid_from"), "dd/MM/yyyy"))
    days = F.datediff(file_date(F.col("source_file")), valid)
    return feed.select("source_file", "vin", "valid_from", days.alias("days_late")).where(F.col("days_late") > min_days)


def survey_coverage(sales: DataFrame, deliveries: DataFrame, sent: DataFrame) -> DataFrame:
    """Distinct vins sold per ``bir_code``, how many are registered as delivered, how many had a survey
    sent, and the share of the latter."""
    sold = sales.select("bir_code", "vin").distinct()
    flagged = flag_match(flag_match(sold, deliveries, "confirmed"), sent, "surveyed")
    return (
        flagged.groupBy("bir_code")
        .agg(F.count("*").alias("vehicles"), F.count_if("confirmed").alias("confirmed"),
             F.count_if("surveyed").alias("surveyed"))
        .withColumn("coverage", F.col("surveyed") / F.col("vehicles"))
    )
