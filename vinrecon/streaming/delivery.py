"""The daily job run live: each feed file that lands is one run with everything a run delivers.

The stream carries file names, not rows, so every file is read by its own header. Per micro-batch and
file it writes, under a state folder on shared storage::

    backup/batch=<id>/source_file=<name>    the normalised input, as gzipped ';' text
    output/batch=<id>/run_date=<day>        the corrected rows (the committed copy)
    feed/batch=<id>/run_date=<day>          the same rows as ';' text, its header in the delivered names
    report/batch=<id>/run_date=<day>        the audit report
    backlog/                                what the runs parked or closed

and a commit marker at last. A batch that stopped before its marker is done again from the backlog of the
last committed one; a batch with a marker is never done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..operators.feed import normalize_feed
from ..plans.daily import StateStore
from ..plans.reconcile import DEFAULT_LOOKBACK_DAYS, read_output, reconcile_files, runs_from_files, write_output
from ..plans.report import RUN_REPORT_COLUMNS, run_reports
from ..schemas import FEED_COLUMNS, STATE_COLUMN
from ..sources.feed_csv import read_feed, to_external_names, write_feed
from ..sources.staging import staged, working_data
from ..sources.tables import MasterTables
from .reconcile import batch_name, committed_rows

# What Spark's reader of whole files gives; only the path is read.
_FILES = "path string, modificationTime timestamp, length long, content binary"

REPORT_SCHEMA = StructType([
    StructField(c, DateType() if c in ("run_date", "delivery_date") else StringType()) for c in RUN_REPORT_COLUMNS])


def deliver_stream(
    spark: SparkSession,
    landing: str,
    state_root: str,
    initial_backlog: DataFrame,
    deliveries: DataFrame,
    resend_requests: DataFrame,
    masters: MasterTables,
    days: int = DEFAULT_LOOKBACK_DAYS,
    max_files_per_trigger: int = 64,
    multi_line: bool = False,
):
    """Run every ';' feed file that has landed, in order of arrival, then stop; returns the finished query.

    Register rows with ``arrived_on`` and requests with ``requested_on`` count only for runs of that date or
    later. A run closes what it releases, resends and reports. Started again with the same ``state_root``,
    the stream goes on after the last committed file. A file with a header only works the backlog.
    """
    store = StateStore(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_name(batch_id)) is not None:
            return
        paths = [row.path for row in batch.collect()]  # at most max_files_per_trigger
        folder = lambda table: f"{state_root}/{table}/batch={batch_id}"
        with working_data(spark):
            feed = staged(read_feed(spark, paths, FEED_COLUMNS, multi_line, file_column="source_file"), "landed-feed")
            write_feed(normalize_feed(feed), folder("backup"), dedupe=False, partition_by="source_file", compression="gzip")

            names = spark.createDataFrame([(path.rpartition("/")[2],) for path in paths], "source_file string")
            state = store.latest_backlog() or store.backlog.begin(initial_backlog)
            waiting = store.backlog.rows(state).where(~F.col(STATE_COLUMN))
            result = reconcile_files(feed, waiting, deliveries, resend_requests, days, runs_from_files(names), close_served=True)
            write_output(result, folder("output"))
            corrected = read_output(spark, folder("output"), result.columns)
            write_feed(to_external_names(corrected), folder("feed"), dedupe=False, partition_by="run_date")
            run_reports(masters, result).hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date").parquet(
                folder("report"))
            state = store.backlog.add(state, result.closed_keys(), result.parked_rows())
        store.commit(batch_name(batch_id), {"backlog": state, "batch": batch_id})

    files = spark.readStream.format("binaryFile").schema(_FILES).option("latestFirst", "false").option(
        "maxFilesPerTrigger", str(max_files_per_trigger)).load(landing)
    query = (
        files.select("path").writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def delivered_reports(spark: SparkSession, state_root: str) -> DataFrame:
    """The audit reports of all committed runs."""
    return committed_rows(spark, state_root, "report", REPORT_SCHEMA)
