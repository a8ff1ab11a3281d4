"""Intermediate results written once to the shared folder, so that later steps neither recompute
them nor depend on the executors that made them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from . import fs
from ..session import new_work_dir

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def staged(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    With ``path`` it is kept there instead, and not written again if an earlier write there has finished.

    The read uses the schema that was written, so an empty result is an empty table, and the new
    DataFrame's plan starts at the files: a lost executor costs only its running tasks.
    """
    if path is not None:
        if not fs.exists(df.sparkSession, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    path = new_work_dir(df.sparkSession, purpose)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_data(spark: SparkSession) -> Iterator[None]:
    """Delete what ``staged`` wrote inside once the block ends, for callers that have written their results."""
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in made:
            fs.delete(spark, path)
