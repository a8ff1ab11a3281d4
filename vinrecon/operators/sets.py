"""Set operators: union by name, labelled unions, membership flags and an ordered cap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append(*frames: DataFrame) -> DataFrame:
    """Union all, aligned by column name; a column missing from a frame is null there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def tagged_union(frames_by_label, key: str = "vin", label: str = "status") -> DataFrame:
    """Distinct (key, label) pairs from ``[(label, frame), ...]``; a key may carry several labels."""
    parts = [frame.select(key, F.lit(text).alias(label)) for text, frame in frames_by_label]
    return append(*parts).distinct()


def flag_membership(df: DataFrame, keys: DataFrame, name: str, key: str = "vin", yes: str = "Si",
                    no: str = "No") -> DataFrame:
    """``df`` with column ``name``: ``yes`` when its key is among ``keys``, else ``no``.

    The keys are reduced to distinct values first, so the left join never multiplies rows.
    """
    marks = keys.select(key).distinct().withColumn("_member", F.lit(True))
    return df.join(marks, key, "left").withColumn(
        name, F.when(F.col("_member"), F.lit(yes)).otherwise(F.lit(no))
    ).drop("_member")


def cap(df: DataFrame, n: int, order_by: str = "vin") -> DataFrame:
    """The first ``n`` rows in byte order of ``order_by``: each partition keeps its own first ``n``."""
    return df.orderBy(order_by).limit(n)
