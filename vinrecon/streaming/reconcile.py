"""Streaming reconciliation: each landed feed file is one run, the backlog carried between them.

Each micro-batch takes the files that landed since the last one (in arrival order), reconciles
each file as its own run in date order with :func:`reconcile_runs`, and writes, keyed by batch
id: the runs' outputs, then what changed in the backlog, then a commit marker. ``foreachBatch`` may
replay a batch after a failure; a batch id that has a marker is skipped, and an uncommitted one
is recomputed from the last committed backlog, so each file is applied exactly once.

A second stream releases backlog rows as delivery register entries arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..operators.backlog import pending
from ..operators.skew import join_hot_values
from ..plans.daily import StateStore
from ..plans.reconcile import DEFAULT_LOOKBACK_DAYS, reconcile_files, write_output
from ..schemas import STATE_COLUMN, text_schema
from ..session import small_tasks
from ..sources.feed_csv import file_date
from ..sources.staging import staged, working_data
from .ingest import feed_file_stream


def reconcile_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    state_root: str,
    initial_backlog: DataFrame,
    deliveries: DataFrame,
    resend_requests: DataFrame,
    days: int = DEFAULT_LOOKBACK_DAYS,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 64,
):
    """Run the reconciliation stream over what has landed, then stop; returns the finished query.

    Started again with the same ``state_root``, it resumes after the last committed file.
    """
    store = StateStore(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_name(batch_id)) is not None:
            return
        rows = batch.persist()
        try:
            # A batch has its own session, and its rows meet those of the state in either.
            with small_tasks(spark, batch.sparkSession), working_data(spark):
                state = store.latest_backlog() or store.backlog.begin(initial_backlog)
                waiting = store.backlog.rows(state).where(~F.col(STATE_COLUMN))
                result = reconcile_files(rows, waiting, deliveries, resend_requests, days)
                write_output(result, f"{state_root}/output/batch={batch_id}")
                state = store.backlog.add(state, result.closed_keys(), result.parked_rows())
        finally:
            rows.unpersist()
        store.commit(batch_name(batch_id), {"backlog": state, "batch": batch_id})

    stream = feed_file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def batch_name(batch_id: int) -> str:
    """The run id of a micro-batch."""
    return f"batch-{batch_id:08d}"


def committed_rows(spark: SparkSession, state_root: str, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table`` that every committed batch wrote; no rows before the first.

    The batches are partitions of one table. They commit in order, so all up to the last committed one
    count, and what a later one may have left unfinished is pruned.
    """
    last = StateStore(spark, state_root).latest()
    if last is None:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema, StructField("batch", LongType())])
    rows = spark.read.schema(stored).parquet(f"{state_root}/{table}")
    return rows.where(F.col("batch") <= last["batch"]).select(*schema.names)


def committed_outputs(spark: SparkSession, state_root: str, columns) -> DataFrame:
    """The corrected feed rows of every committed batch: run date and feed columns."""
    return committed_rows(spark, state_root, "output", StructType([StructField("run_date", DateType()), *text_schema(columns)]))


def release_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    state_root: str,
    initial_backlog: DataFrame,
    days: int = DEFAULT_LOOKBACK_DAYS,
    max_files_per_trigger: int | None = 8,
):
    """Release pending private backlog rows as register entries land, carrying the backlog.

    The landed entries carry ``source_file``, and the date in that name is their arrival date: copying a
    file or restarting changes nothing. An entry confirms its vin when its delivery date lies inside
    ``[arrived_on - days, arrived_on]``. Each micro-batch releases the pending private rows of the vins it
    confirms (written, keyed by batch id, with the arrival date of the first confirming entry) and closes
    every row of those vins. Because the window is per entry, how files are
    grouped into batches does not change which rows are released. Files are taken oldest first.
    """
    store = StateStore(spark, state_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_name(batch_id)) is not None:
            return
        state = store.latest_backlog() or store.backlog.begin(initial_backlog)
        waiting = store.backlog.rows(state).where(~F.col(STATE_COLUMN))
        confirmed = (
            batch.where(F.col("delivered_on").between(F.date_sub(F.col("arrived_on"), days), F.col("arrived_on")))
            .groupBy("vin").agg(F.min("arrived_on").alias("released_on"))
        )
        with working_data(spark):
            # A release closes every row of its vin, private or not.
            served = waiting.where(pending(private=True)).select("vin").distinct().join(confirmed, "vin")
            rows = staged(join_hot_values(waiting, served, "vin", "inner"), "released")
            rows.where(pending(private=True)).select(*state["columns"], "released_on").write.mode("overwrite").parquet(
                f"{state_root}/released/batch={batch_id}")
            state = store.backlog.add(state, rows)
        store.commit(batch_name(batch_id), {"backlog": state, "batch": batch_id})

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files_per_trigger or 1000))
        .option("latestFirst", "false")
        .option("basePath", landing)
        .parquet(landing)
        .withColumn("arrived_on", file_date(F.col("source_file")))
    )
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def released_rows(spark: SparkSession, state_root: str, columns) -> DataFrame:
    """Rows released by every committed batch of the release stream; no rows before the first."""
    return committed_rows(spark, state_root, "released", text_schema(columns).add("released_on", "date"))
