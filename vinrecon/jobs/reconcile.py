"""Reconciliation jobs over a folder of Parquet tables: one run, its next backlog, statuses and counts.

The run date and look-back of these jobs are fixed so that their results are reproducible:
``as_of`` 2026-01-01 and 90 days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.daily import run_daily
from ..plans.reconcile import (
    read_run_outputs,
    reconcile_files,
    reconcile_run,
    register_arrivals,
    requests_by_day,
    survey_send_history,
    write_runs,
)
from ..schemas import CHANNEL_CONSENTS, FEED_COLUMNS, STATE_COLUMN
from ..session import new_work_dir
from ..sources.tables import load_master_tables, load_reconcile_inputs, read_table
from ._sql import CONSENT_CHANGES, FEED_COLUMN_LIST, NORMALIZED_FEED, consent_select, dated_select

AS_OF = date(2026, 1, 1)
LOOKBACK_DAYS = 90

_COLS = FEED_COLUMN_LIST

# Every stage of one run (as_of 2026-01-01, 90 days) as SQL common table expressions.
RECONCILE_STAGES_SQL = f"""
WITH feed AS ({NORMALIZED_FEED}),
reg AS (SELECT DISTINCT vin FROM deliveries),
delivered AS (SELECT {_COLS} FROM feed WHERE vin IN (SELECT vin FROM reg)),
undelivered AS (SELECT {_COLS} FROM feed WHERE vin NOT IN (SELECT vin FROM reg)),
b1 AS (SELECT {_COLS}, processed FROM backlog UNION ALL SELECT {_COLS}, false AS processed FROM undelivered),
released_vins AS (
  SELECT DISTINCT vin FROM b1
  WHERE NOT processed AND vehicle_type = 'VP'
    AND vin IN (SELECT vin FROM deliveries WHERE delivered_on BETWEEN DATE '2026-01-01' - 90 AND DATE '2026-01-01')),
released AS (SELECT {_COLS} FROM b1 WHERE NOT processed AND vehicle_type = 'VP' AND vin IN (SELECT vin FROM released_vins)),
b2 AS (SELECT {_COLS}, processed OR coalesce(vin IN (SELECT vin FROM released_vins), false) AS processed FROM b1),
resent AS (SELECT {_COLS} FROM b2 WHERE NOT processed AND vehicle_type = 'VP' AND vin IN (SELECT vin FROM resend_requests)),
dated AS (
  SELECT {dated_select('r', 'd.delivered_on')}
  FROM (SELECT * FROM delivered UNION ALL SELECT * FROM released) r JOIN deliveries d ON r.vin = d.vin),
merged AS (SELECT * FROM dated UNION ALL SELECT * FROM resent),
output AS (SELECT DISTINCT {consent_select()} FROM merged WHERE vehicle_type IS DISTINCT FROM 'VU'),
nonprivate AS (
  SELECT b.vin FROM b2 b JOIN deliveries d ON b.vin = d.vin
  WHERE NOT b.processed AND b.vehicle_type <> 'VP'),
top_nonprivate AS (SELECT vin FROM nonprivate ORDER BY vin LIMIT 500),
statuses AS (
  SELECT DISTINCT vin, status FROM (
    SELECT vin, 'No' AS status FROM undelivered
    UNION ALL SELECT vin, 'Si' FROM delivered
    UNION ALL SELECT vin, 'Procesado' FROM released
    UNION ALL SELECT vin, 'Reenvio' FROM resent
    UNION ALL SELECT vin, 'Si' FROM top_nonprivate)),
changed AS (SELECT DISTINCT vin FROM merged WHERE {CONSENT_CHANGES})
"""

RECONCILE_RUN_SQL = RECONCILE_STAGES_SQL + "SELECT * FROM output"

NEXT_BACKLOG_SQL = RECONCILE_STAGES_SQL + f"SELECT {_COLS}, processed FROM b2"

STATUS_LIST_SQL = RECONCILE_STAGES_SQL + "SELECT vin, status FROM statuses"

CONSENT_CHANGE_FLAG_SQL = RECONCILE_STAGES_SQL + """
SELECT s.vin, s.status, CASE WHEN c.vin IS NULL THEN 'No' ELSE 'Si' END AS consent_changed
FROM statuses s LEFT JOIN changed c ON s.vin = c.vin"""

RUN_SUMMARY_SQL = RECONCILE_STAGES_SQL + f"""
SELECT
  (SELECT count(*) FROM survey_feed) AS feed_rows,
  (SELECT count(*) FROM delivered) AS delivered_rows,
  (SELECT count(*) FROM undelivered) AS undelivered_rows,
  (SELECT count(*) FROM released) AS released_rows,
  (SELECT count(*) FROM resent) AS resent_rows,
  (SELECT count(*) FROM nonprivate) AS nonprivate_rows,
  (SELECT count(*) FROM merged WHERE {CONSENT_CHANGES}) AS consent_changed_rows,
  (SELECT count(*) FROM output) AS output_rows"""

# Each value of the sent rows that the run changed: dates taken from the register, consents overridden.
FEED_CHANGE_LOG_SQL = RECONCILE_STAGES_SQL + """,
pairs AS (
  SELECT r.*, strftime(d.delivered_on, '%d/%m/%Y') AS day
  FROM (SELECT * FROM delivered UNION ALL SELECT * FROM released) r JOIN deliveries d ON r.vin = d.vin
  WHERE d.delivered_on IS NOT NULL AND r.vehicle_type IS DISTINCT FROM 'VU'),
changes AS (
  SELECT vin, 'last_update' AS column_name, last_update AS old_value, day || ' 12:00:00' AS new_value FROM pairs
  UNION ALL SELECT vin, 'valid_from', valid_from, day FROM pairs
  UNION ALL SELECT vin, 'delivery_date', delivery_date, day FROM pairs
  UNION ALL SELECT vin, 'survey_consent_date', survey_consent_date, day FROM pairs
  UNION ALL SELECT vin, 'survey_consent', 'N', 'Y' FROM changed)
SELECT DISTINCT * FROM changes WHERE old_value IS DISTINCT FROM new_value"""

# A run whose feed file is empty: the same stages over a feed with no rows.
BACKLOG_ONLY_RUN_SQL = RECONCILE_RUN_SQL.replace(
    f"WITH feed AS ({NORMALIZED_FEED})", f"WITH feed AS ({NORMALIZED_FEED} WHERE false)", 1
)


# What decides a vin's status and whether its consent changes.
_STATUS_COLUMNS = ("vin", "vehicle_type", *CHANNEL_CONSENTS, "survey_consent")


def _result(spark: SparkSession, tables_dir: str, columns=FEED_COLUMNS):
    """One run over the given feed columns; only these are read and stored on the way."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    return inputs, reconcile_run(inputs.feed.select(*columns), inputs.backlog.select(*columns, STATE_COLUMN),
                                 inputs.deliveries, inputs.resend_requests, AS_OF, LOOKBACK_DAYS)


def reconcile_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full run: writes the backup, the corrected feed, statuses and changed vins, then the
    next backlog snapshot, and returns the corrected feed as committed."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    done = run_daily(spark, inputs, new_work_dir(spark, "reconcile"), run_id="run-20260101",
                     as_of=AS_OF, days=LOOKBACK_DAYS)
    return done.output()


def corrected_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected feed of one run, without writing anything."""
    _, result = _result(spark, tables_dir)
    return result.run_output()


def next_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog after one run: parked rows added, released vins closed, nothing dropped."""
    _, result = _result(spark, tables_dir)
    return result.next_backlog()


def status_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (vin, status) of every vin the run touched."""
    _, result = _result(spark, tables_dir, _STATUS_COLUMNS)
    return result.statuses()


def consent_change_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status row with 'Si' when the run's consent rule changed that vin, else 'No'."""
    _, result = _result(spark, tables_dir, _STATUS_COLUMNS)
    changed = result.changed_vins(0).withColumn("consent_changed", F.lit("Si"))
    return (result.statuses().join(changed, "vin", "left")
            .select("vin", "status", F.coalesce("consent_changed", F.lit("No")).alias("consent_changed")))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of one run."""
    inputs, result = _result(spark, tables_dir)
    return result.summary(inputs.feed)


def multi_day_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily feed file reconciled in date order (as_of its file date, 90 days), carrying the backlog.

    Writes one output folder per run (partitioned by run date) and the versioned backlog, from
    which the snapshot after any run is a filter; returns the written outputs.
    """
    inputs = load_reconcile_inputs(spark, tables_dir)
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, LOOKBACK_DAYS)
    root = new_work_dir(spark, "multi-day")
    write_runs(result, root)
    return read_run_outputs(spark, root, result.columns)


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that one run changed in the rows it sent, for audit."""
    _, result = _result(spark, tables_dir)
    return result.value_changes()


def backlog_at_run(spark: SparkSession, tables_dir: str, as_of: date = date(2025, 6, 30)) -> DataFrame:
    """The backlog as it stood after the last daily file dated ``as_of`` or earlier."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    return reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests,
                           LOOKBACK_DAYS).backlog_at(as_of)


def close_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog after all daily files when runs also close what they resend or report, with the date
    and the reason of each closing. Writes each run's output and the versioned backlog."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests,
                             LOOKBACK_DAYS, close_served=True)
    write_runs(result, new_work_dir(spark, "close-served"))
    closed = F.col("processed") | F.col("closed_on").isNotNull()
    return result.dated_history().select(*result.columns, closed.alias("processed"), "closed_on", "closed_by")


def _arriving(spark: SparkSession, tables_dir: str):
    """All daily files, each run knowing the register and the requests as they stood on its day."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    register = register_arrivals(read_table(spark, tables_dir, "delivery_arrivals"))
    requests = requests_by_day(inputs.resend_requests)
    return inputs, reconcile_files(inputs.feed, inputs.backlog, register, requests, LOOKBACK_DAYS)


def arriving_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily file against the register and requests known by its date, so that parked rows go out
    once their delivery is registered. Writes outputs per run and the versioned backlog."""
    _, result = _arriving(spark, tables_dir)
    root = new_work_dir(spark, "arriving-register")
    write_runs(result, root)
    return read_run_outputs(spark, root, result.columns)


def send_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vin: when its record first came in, when and how often it was sent, and how long it waited."""
    inputs, result = _arriving(spark, tables_dir)
    return survey_send_history(inputs.feed, result)


def scheduled_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily entry point: backup, corrected feed, statuses, audit report, then the next backlog.

    The whole feed table is the day's input; returns the audit report as written.
    """
    inputs = load_reconcile_inputs(spark, tables_dir)
    done = run_daily(spark, inputs, new_work_dir(spark, "daily"), run_id="run-20260101", as_of=AS_OF,
                     days=LOOKBACK_DAYS, masters=load_master_tables(spark, tables_dir))
    return done.report()


def backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned backlog of the multi-day reconcile: each row with the run date that parked it
    (null for rows already in the backlog) and the run date that closed it (null while pending)."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, LOOKBACK_DAYS)
    return result.dated_history()
