"""Backlog operators: the state table of parked feed rows and the flag that closes them.

The backlog is a table of feed rows plus ``processed`` (false while pending). Operators return new
frames; persisting them is left to the caller, who writes each state as a new snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PRIVATE_TYPE, STATE_COLUMN, feed_columns_of
from .feed import split_by_match, with_pending_flag
from .sets import cap
from .skew import join_hot_values


def pending(private: bool | None = None) -> Column:
    """Pending rows; ``private`` True keeps type exactly 'VP', False keeps non-null types other than 'VP'."""
    cond = ~F.col(STATE_COLUMN)
    if private is True:
        cond = cond & (F.col("vehicle_type") == PRIVATE_TYPE)
    elif private is False:
        cond = cond & F.col("vehicle_type").isNotNull() & (F.col("vehicle_type") != PRIVATE_TYPE)
    return F.coalesce(cond, F.lit(False))


def within_lookback(col: Column | str, as_of: date, days: int) -> Column:
    """The date lies from ``as_of - days`` to ``as_of``, both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.date_sub(F.lit(as_of), days), F.lit(as_of))


def park(backlog: DataFrame, undelivered: DataFrame) -> DataFrame:
    """Append undelivered feed rows of every vehicle type as pending; repeated rows kept."""
    columns = feed_columns_of(backlog.columns)
    rows = with_pending_flag(undelivered.select(*columns))
    return backlog.select(*columns, STATE_COLUMN).unionByName(rows)


def park_feed(backlog: DataFrame, normalized_feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The backlog grown by the feed rows whose vin is not in the register."""
    _, undelivered = split_by_match(normalized_feed, deliveries)
    return park(backlog, undelivered)


def released_keys(backlog: DataFrame, deliveries: DataFrame, as_of: date, days: int) -> DataFrame:
    """Distinct vins of pending private rows with a delivery inside the look-back window."""
    recent = deliveries.where(within_lookback("delivered_on", as_of, days)).select("vin").distinct()
    return backlog.where(pending(private=True)).select("vin").join(recent, "vin", "left_semi").distinct()


def release(backlog: DataFrame, deliveries: DataFrame, as_of: date, days: int) -> DataFrame:
    """Pending private rows with a delivery inside the window; several register rows do not multiply them."""
    recent = deliveries.where(within_lookback("delivered_on", as_of, days)).select("vin").distinct()
    return backlog.where(pending(private=True)).join(recent, "vin", "left_semi")


def mark_processed(backlog: DataFrame, keys: DataFrame) -> DataFrame:
    """Close every row of the given vins, whatever its vehicle type; other rows keep their flag.

    The keys are reduced to distinct values first, so the left join never multiplies rows.
    """
    flagged = keys.select("vin").distinct().withColumn("_closed", F.lit(True))
    columns = feed_columns_of(backlog.columns)
    return (
        backlog.join(flagged, "vin", "left")
        .select(*columns, (F.col(STATE_COLUMN) | F.coalesce(F.col("_closed"), F.lit(False))).alias(STATE_COLUMN))
    )


def resends(backlog: DataFrame, resend_requests: DataFrame) -> DataFrame:
    """Pending private rows whose vin (exactly) has a resend request, delivered or not."""
    return backlog.where(pending(private=True)).join(resend_requests.select("vin").distinct(), "vin", "left_semi")


def non_private_delivered(backlog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(vin, rows) of the pending non-private rows whose vin is registered, any date.

    ``rows`` counts each backlog row with each register row of its vin. Both sides are counted per vin
    before they meet, so no vin is hot and no pairs are formed.
    """
    register = deliveries.groupBy("vin").agg(F.count("*").alias("entries"))
    waiting = backlog.where(pending(private=False)).groupBy("vin").agg(F.count("*").alias("open"))
    return waiting.join(register, "vin").select("vin", (F.col("open") * F.col("entries")).alias("rows"))


def first_rows(counted: DataFrame, n: int) -> DataFrame:
    """The vins of the first ``n`` rows in vin order, each as often as it counts (a top-k: every partition
    keeps its own first ``n`` before one small merge)."""
    repeated = F.explode(F.array_repeat("vin", F.least("rows", F.lit(n)).cast("int"))).alias("vin")
    return cap(cap(counted, n).select(repeated), n)


def stuck_keys(backlog: DataFrame, deliveries: DataFrame, as_of: date, days: int) -> DataFrame:
    """Pending private vins whose every register date lies before the look-back window.

    Both sides are aggregated per vin before the join: one row per vin each.
    """
    counts = backlog.where(pending(private=True)).groupBy("vin").agg(F.count(F.lit(1)).alias("pending_rows"))
    latest = (deliveries.where(F.col("delivered_on").isNotNull())
              .groupBy("vin").agg(F.max("delivered_on").alias("latest_delivery")))
    return (
        counts.join(latest, "vin")
        .where(F.col("latest_delivery") < F.date_sub(F.lit(as_of), days))
        .select("vin", "latest_delivery", "pending_rows")
    )


def pending_summary(backlog: DataFrame) -> DataFrame:
    """Rows and distinct vins per (vehicle type as stored, state)."""
    return backlog.groupBy("vehicle_type", STATE_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vin").alias("vins")
    )


def unserved_requests(resend_requests: DataFrame, backlog: DataFrame) -> DataFrame:
    """Requested vins with no pending private backlog row, and why.

    'not_in_backlog' when no row has the vin, 'processed' when all its rows are closed, else
    'not_private'. The backlog is reduced to one row per vin before the join.
    """
    per_vin = backlog.groupBy("vin").agg(
        F.max(pending(private=True)).alias("servable"),
        F.min(F.col(STATE_COLUMN)).alias("all_processed"),
    )
    requests = resend_requests.select("vin").distinct()
    joined = requests.join(per_vin, "vin", "left").where(~F.coalesce(F.col("servable"), F.lit(False)))
    reason = (
        F.when(F.col("all_processed").isNull(), F.lit("not_in_backlog"))
        .when(F.col("all_processed"), F.lit("processed"))
        .otherwise(F.lit("not_private"))
    )
    return joined.select("vin", reason.alias("reason"))
