"""What the document operators share: sizes, digests and keeping the rows of a decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs without white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANK + "+", " "), 256))


# Stands for a null id in tasks, where pandas would turn a column with nulls into floats.
NO_ID = -(2**63)


def solid_id() -> Column:
    """``doc_id`` without nulls, for pandas."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def true_id(name: str = "doc_id") -> Column:
    """The id column ``name`` with its nulls back."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def text_key(text: Column) -> Column:
    """A hash that tells apart the texts that rows of one ``doc_id`` may have."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def take_rows(documents: DataFrame, decided: DataFrame, times: Column) -> DataFrame:
    """The rows of ``documents``, in their own columns, as often as ``times`` says.

    ``decided`` has a row for each of ``documents``, with its ``doc_id`` and ``text_key``. Rows that
    repeat both count together, and whichever comes first stands for them.
    """
    key = lambda text: [F.col("doc_id").isNull().alias("__null"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("__id"), text.alias("__text")]
    on = ["__null", "__id", "__text"]
    taken = decided.select(*key(F.col("text_key")), times.cast("long").alias("__times")).groupBy(*on).agg(
        F.sum("__times").alias("__times")).where("__times > 0")
    rows = documents.select("*", *key(text_key(F.col("text")))).dropDuplicates(on)
    return rows.join(taken, on).withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*documents.columns)
