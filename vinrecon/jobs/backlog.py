"""Backlog jobs: parking, release, closing, resends and backlog health, as of 2026-01-01 with 90 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import backlog as B
from ..operators.feed import normalize_feed
from ..schemas import FEED_COLUMNS, STATE_COLUMN
from ..session import new_work_dir
from ..sources.tables import read_table
from ._sql import FEED_COLUMN_LIST, NORMALIZED_FEED
from .reconcile import AS_OF, LOOKBACK_DAYS

_COLS = FEED_COLUMN_LIST
_WINDOW = "delivered_on BETWEEN DATE '2026-01-01' - 90 AND DATE '2026-01-01'"

BACKLOG_PARK_SQL = f"""
SELECT {_COLS}, processed FROM backlog
UNION ALL
SELECT {_COLS}, false FROM ({NORMALIZED_FEED}) f WHERE vin NOT IN (SELECT vin FROM deliveries)"""

BACKLOG_RELEASE_SQL = f"""
SELECT {_COLS} FROM backlog
WHERE NOT processed AND vehicle_type = 'VP' AND vin IN (SELECT vin FROM deliveries WHERE {_WINDOW})"""

BACKLOG_MARK_PROCESSED_SQL = f"""
WITH released AS ({BACKLOG_RELEASE_SQL})
SELECT {_COLS}, processed OR coalesce(vin IN (SELECT vin FROM released), false) AS processed FROM backlog"""

BACKLOG_RESENDS_SQL = f"""
SELECT {_COLS} FROM backlog
WHERE NOT processed AND vehicle_type = 'VP' AND vin IN (SELECT vin FROM resend_requests)"""

DELIVERED_NON_PRIVATE_TOP500_SQL = """
SELECT b.vin FROM backlog b JOIN deliveries d ON b.vin = d.vin
WHERE NOT b.processed AND b.vehicle_type <> 'VP'
ORDER BY b.vin LIMIT 500"""

BACKLOG_STUCK_VINS_SQL = """
WITH p AS (SELECT vin, count(*) AS pending_rows FROM backlog WHERE NOT processed AND vehicle_type = 'VP' GROUP BY vin),
d AS (SELECT vin, max(delivered_on) AS latest_delivery FROM deliveries WHERE delivered_on IS NOT NULL GROUP BY vin)
SELECT p.vin, d.latest_delivery, p.pending_rows FROM p JOIN d ON p.vin = d.vin
WHERE d.latest_delivery < DATE '2026-01-01' - 90"""

BACKLOG_PENDING_SUMMARY_SQL = """
SELECT vehicle_type, processed, count(*) AS rows, count(DISTINCT vin) AS vins
FROM backlog GROUP BY vehicle_type, processed"""

RESEND_REQUESTS_UNSERVED_SQL = """
WITH r AS (SELECT DISTINCT vin FROM resend_requests),
b AS (SELECT vin, bool_or(NOT processed AND coalesce(vehicle_type = 'VP', false)) AS servable,
             bool_and(processed) AS all_processed FROM backlog GROUP BY vin)
SELECT r.vin, CASE WHEN b.vin IS NULL THEN 'not_in_backlog' WHEN b.all_processed THEN 'processed'
                   ELSE 'not_private' END AS reason
FROM r LEFT JOIN b ON r.vin = b.vin WHERE NOT coalesce(b.servable, false)"""


def _write_snapshot(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a backlog state as a new snapshot folder and return it as read back."""
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def backlog_park(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog grown by the feed's undelivered rows, written as a new snapshot."""
    feed = normalize_feed(read_table(spark, tables_dir, "survey_feed")).select(*FEED_COLUMNS)
    grown = B.park_feed(read_table(spark, tables_dir, "backlog"), feed, read_table(spark, tables_dir, "deliveries"))
    return _write_snapshot(spark, grown.select(*FEED_COLUMNS, STATE_COLUMN), "backlog-parked")


def backlog_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending private backlog rows whose delivery arrived inside the look-back window."""
    rows = B.release(read_table(spark, tables_dir, "backlog"), read_table(spark, tables_dir, "deliveries"),
                     AS_OF, LOOKBACK_DAYS)
    return rows.select(*FEED_COLUMNS)


def backlog_mark_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backlog row, closed when its vin is released, written as a new snapshot."""
    backlog = read_table(spark, tables_dir, "backlog")
    keys = B.released_keys(backlog, read_table(spark, tables_dir, "deliveries"), AS_OF, LOOKBACK_DAYS)
    return _write_snapshot(spark, B.mark_processed(backlog, keys).select(*FEED_COLUMNS, STATE_COLUMN),
                           "backlog-closed")


def backlog_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending private backlog rows with a resend request."""
    rows = B.resends(read_table(spark, tables_dir, "backlog"), read_table(spark, tables_dir, "resend_requests"))
    return rows.select(*FEED_COLUMNS)


def delivered_non_private_top500(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 500 vins, in vin order, of pending non-private rows joined to the register."""
    counted = B.non_private_delivered(read_table(spark, tables_dir, "backlog"), read_table(spark, tables_dir, "deliveries"))
    return B.first_rows(counted, 500)


def backlog_stuck_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending private vins delivered only before the look-back window, hence never released."""
    return B.stuck_keys(read_table(spark, tables_dir, "backlog"), read_table(spark, tables_dir, "deliveries"),
                        AS_OF, LOOKBACK_DAYS)


def backlog_pending_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog size by vehicle type and state."""
    return B.pending_summary(read_table(spark, tables_dir, "backlog"))


def resend_requests_unserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resend requests that no run can serve, with the reason."""
    return B.unserved_requests(read_table(spark, tables_dir, "resend_requests"), read_table(spark, tables_dir, "backlog"))
