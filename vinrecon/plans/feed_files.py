"""One run over feed files as suppliers send them, and the corrected file they get back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..schemas import FEED_COLUMNS, META_COLUMNS, STATE_COLUMN
from ..sources.feed_csv import read_feed, rename_columns, to_external_names, write_feed
from ..sources.tables import ReconcileInputs
from .reconcile import DEFAULT_LOOKBACK_DAYS, reconcile_run


def reconcile_sent_files(spark: SparkSession, folder: str, tables: ReconcileInputs, as_of: date, out: str,
                         days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Reconcile all files of ``folder`` as one run and write the corrected feed to ``out``.

    Values are bound by each file's header. Columns that no rule names go through every step with their
    row, even one named like a column that the run adds itself; they are ``''`` on rows that were in the
    backlog before. Null counts as ``''`` everywhere. The corrected file has the delivered column names;
    the result is that file, read back under the working names. ``tables.feed`` is not used.
    """
    feed = read_feed(spark, folder, FEED_COLUMNS, multi_line=True)
    carried = {c: f"sent_{c}" for c in feed.columns if c in META_COLUMNS}
    feed = rename_columns(feed, carried)
    backlog = tables.backlog.select(*FEED_COLUMNS, STATE_COLUMN)
    for name in feed.columns[len(FEED_COLUMNS):]:
        backlog = backlog.selectExpr("*", f"'' AS `{name}`")
    result = reconcile_run(feed, backlog.fillna("", subset=[c for c in backlog.columns if c != STATE_COLUMN]),
                           tables.deliveries, tables.resend_requests, as_of, days)
    corrected = rename_columns(result.run_output(), {held: name for name, held in carried.items()})
    write_feed(to_external_names(corrected), out, dedupe=False)
    return read_feed(spark, out, corrected.columns, multi_line=True)
