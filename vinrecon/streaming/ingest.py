"""Ingest feed files as they land, exactly once, into the normalised feed table.

The file source records in its checkpoint which files each micro-batch took, and the Parquet file
sink commits a batch's files together with the batch id, so a restart after a stop (between or
inside batches) neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.feed import normalize_feed, with_pending_flag


def feed_file_stream(spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, csv_options: dict | None = None) -> DataFrame:
    """A stream of the feed files landing under ``landing``, oldest first.

    ``fmt`` is "csv" for ';' feed files (read with the given all-text schema) or "parquet" for
    files already landed as tables. Partition folders such as ``source_file=<name>`` become columns.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("basePath", landing)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        from ..sources.feed_csv import _READ_OPTIONS

        rows = reader.options(**{**_READ_OPTIONS, **(csv_options or {})}).csv(landing)
    else:
        rows = reader.format(fmt).load(landing)
    # A feed file carries only feed columns: its name and arrival time come from the file itself.
    if "source_file" not in rows.columns:
        rows = rows.withColumn("source_file", F.col("_metadata.file_name"))
    if "received_at" not in rows.columns:
        rows = rows.withColumn("received_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return rows


def ingest_stream(spark: SparkSession, landing: str, schema: StructType, table_path: str, checkpoint: str,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None, until_idle: bool = True):
    """Normalise landed feed rows, mark them pending and append them to the table at ``table_path``.

    With ``until_idle`` the query processes what has landed, in batches of at most
    ``max_files_per_trigger`` files, and stops (``availableNow``); started again later it takes
    only files it has not committed. Otherwise it keeps running and the caller owns the query.
    """
    rows = with_pending_flag(normalize_feed(feed_file_stream(spark, landing, schema, fmt, max_files_per_trigger)))
    writer = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    if not until_idle:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
