"""The ';'-separated feed file: read it as text, write the corrected feed, its backup and the report.

CSV options are chosen so a write followed by a read gives the same strings back: ``''`` is written
as ``""`` and read back as ``''``, null is an unquoted empty field, spaces at either end are kept,
and a value holding ``;``, ``"`` or a line break is quoted with ``"`` doubled inside.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import EXTERNAL_FEED_NAMES, STATE_COLUMN, text_schema
from .fs import first_line

FEED_SEPARATOR = ";"
# Header lines read at a time.
HEADER_READERS = 16

# Options shared by reading and writing the feed.
_CSV_OPTIONS = {
    "sep": FEED_SEPARATOR,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""', "quoteAll": "false", "lineSep": "\n"}
# On read, a quoted empty field is '' and an unquoted one is null: the null marker is set to a
# character that never occurs in the feed, so '' is not turned into null.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000", "mode": "FAILFAST"}


def files_by_header(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """The files under ``path``, grouped by their header line; zero-byte files are left out.

    Spark lists the files without opening them. Of each, only the first line is read, several at a time.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = [row.path for row in listed.where("length > 0").select("path").collect()]
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        headers = list(readers.map(lambda file: first_line(spark, file), files))
    return [sorted(f for f, h in zip(files, headers) if h == header) for header in sorted(set(headers))]


def read_feed(spark: SparkSession, path: str | list[str], columns, multi_line: bool = False,
              file_column: str | None = None) -> DataFrame:
    """Read feed files with every column as text, bound by the names in each file's header.

    The configured columns come first, null where a file lacks one, and any others follow. A header
    may use the delivered names. Files may differ in their columns and in the order of them; those with
    the same header are read together. ``file_column`` names a column for the name of each row's file.

    Nothing is inferred, so leading zeros, ``NA`` and integer-looking codes survive. A file with a
    header only, or a zero-byte file, gives an empty frame with the configured columns: a run over
    it only works the backlog. ``multi_line`` allows quoted line breaks but stops Spark from
    splitting a file between tasks, so it is off unless the feed needs it.
    """
    working = {file_name: name for name, file_name in EXTERNAL_FEED_NAMES.items()}
    columns = [*(working.get(c, c) for c in columns), *filter(None, [file_column])]
    rows = spark.createDataFrame([], text_schema(columns))
    options = {**_READ_OPTIONS, "multiLine": str(multi_line).lower()}
    for number, files in enumerate(files_by_header(spark, path)):
        header = text_schema(spark.read.options(**options).csv(files[0]).columns)
        part = spark.read.options(**options, enforceSchema="false").schema(header).csv(files)
        if file_column:
            part = part.select("*", F.col("_metadata.file_name").alias(file_column))
        part = to_working_names(part)
        rows = part if number == 0 else rows.unionByName(part, allowMissingColumns=True)
    others = [c for c in rows.columns if c not in columns]
    name = lambda c: F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string").alias(c)
    return rows.select(*[name(c) for c in [*columns, *others]])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping`` (old name: new name); dotted names need no quoting."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def to_working_names(df: DataFrame, external=EXTERNAL_FEED_NAMES) -> DataFrame:
    """File column names (``SDI_VHCL.VIN`` ...) to the working names the operators use."""
    return rename_columns(df, {file_name: name for name, file_name in external.items()})


def to_external_names(df: DataFrame, external=EXTERNAL_FEED_NAMES) -> DataFrame:
    """Working names back to the file's column names, for the corrected feed file."""
    return rename_columns(df, dict(external))


def read_external_feed(spark: SparkSession, path: str, file_columns, multi_line: bool = False) -> DataFrame:
    """Read feed files whose header uses the delivered names, in file order, and rename them."""
    return to_working_names(read_feed(spark, path, file_columns, multi_line))


def write_feed(df: DataFrame, path: str, dedupe: bool = True, partition_by: str | None = None,
               compression: str = "none") -> None:
    """Write the corrected feed as one folder of ';' CSV parts with a header.

    The state flag is dropped and, by default, exact repeats are removed. Parts are written in
    parallel; a consumer that needs one file concatenates them. ``partition_by`` names a column that gives
    each of its values a folder instead of being written. With ``compression="gzip"`` the parts are packed, as
    suits an archive; ``read_feed`` reads both.
    """
    out = df.drop(STATE_COLUMN) if STATE_COLUMN in df.columns else df
    if dedupe:
        out = out.dropDuplicates()
    out.write.mode("overwrite").partitionBy(*filter(None, [partition_by])).options(
        **_WRITE_OPTIONS, compression=compression).csv(path)


def backup_path(prefix: str, run_ts: datetime) -> str:
    """The run-stamped archive path: the prefix followed by ``ddMMyyyy.HHmmss``."""
    return f"{prefix}{run_ts.strftime('%d%m%Y.%H%M%S')}"


def write_backup(df: DataFrame, prefix: str, run_ts: datetime) -> str | None:
    """Archive the normalised input of a run as gzipped ';' text, repeated rows kept and state flag dropped.

    An empty input writes nothing and returns None. The emptiness test reads one row only.
    """
    out = df.drop(STATE_COLUMN) if STATE_COLUMN in df.columns else df
    if out.isEmpty():
        return None
    path = backup_path(prefix, run_ts)
    write_feed(out, path, dedupe=False, compression="gzip")
    return path


def write_report(df: DataFrame, path: str, fmt: str = "parquet", key: str = "vin", key_name: str = "Vin") -> None:
    """Write the audit report without exact repeats, with its key column renamed for readers."""
    out = df.dropDuplicates()
    if key in out.columns and key != key_name:
        out = out.withColumnRenamed(key, key_name)
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")


def read_written_feed(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read back a folder written by ``write_feed`` with an all-text schema (quoted line breaks allowed)."""
    return read_feed(spark, path, columns, multi_line=True)


def file_date(source_file_col) -> F.Column:
    """The date in a feed file name such as ``feed_20240131.csv``."""
    return F.try_to_date(F.regexp_extract(source_file_col, r"(\d{8})", 1), "yyyyMMdd")
