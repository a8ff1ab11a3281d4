"""Joins that spread a hot key over many tasks.

A key value that holds a large share of one side (the blank vin of the feed and of the backlog,
a fleet lessor's customer id) would send all those rows to one task of a shuffle join. Rows with
a hot key get a salt from a hash of the row (0 .. salts-1) and the other side's rows for hot keys
are repeated once per salt; the join then runs on (key, salt). Each row still meets every
partner it would have met, exactly once, so the result is the plain join's. Cold rows get salt 0
and are neither repeated nor moved differently: one scan and one shuffle per side, as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key values known to be hot: the blank vin that feed rows without a vehicle id share.
BLANK_VIN = ""
DEFAULT_HOT_VINS: tuple[str, ...] = (BLANK_VIN,)

# How many tasks a hot key is spread over.
DEFAULT_SALTS = 32

# A join key holding at least this many rows of the large side is treated as hot.
HOT_KEY_MIN_ROWS = 1_000_000
# The most hot keys that one join salts, the largest first, and the keys that the sketch behind it tracks.
MAX_HOT_KEYS = 1_000
TRACKED_KEYS = 16_384

_SALT = "_salt"


def salted_join(left: DataFrame, right: DataFrame, on, how: str, left_hot: Column, right_hot: Column,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """``left.join(right, on, how)`` with the rows where ``left_hot`` / ``right_hot`` hold salted.

    ``how`` keeps each left row on its own: inner, left, left_semi or left_anti. The salt is a
    hash of the row, so a retried task sends every row where it went the first time.
    """
    on = [on] if isinstance(on, str) else list(on)
    expected = left.join(right, on, how).columns
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn(_SALT, F.when(left_hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    repeats = F.when(right_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn(_SALT, F.explode(repeats))
    return salted_left.join(salted_right, [*on, _SALT], how).select(*expected)


def _value_test(key: str, hot_values) -> Column | None:
    hot = [v for v in (hot_values or ()) if v is not None]
    return F.coalesce(F.col(key).isin(hot), F.lit(False)) if hot else None


def join_hot_values(left: DataFrame, right: DataFrame, key: str = "vin", how: str = "left",
                    hot_values=DEFAULT_HOT_VINS, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join on ``key`` with the listed hot values salted; the plain join when none are listed."""
    test = _value_test(key, hot_values)
    if test is None:
        return left.join(right, key, how)
    return salted_join(left, right, key, how, test, test, salts)


def match_split(left: DataFrame, keys: DataFrame, key: str = "vin",
                hot_values=DEFAULT_HOT_VINS) -> tuple[DataFrame, DataFrame]:
    """(matched, unmatched): rows of ``left`` whose key is, or is not, among ``keys``.

    Neither side ever multiplies rows (``keys`` is reduced to distinct values first), ``left``
    keeps its column order, and rows with a hot key value are spread by salting.
    """
    columns = left.columns
    distinct_keys = keys.select(key).distinct()
    matched = join_hot_values(left, distinct_keys, key, "left_semi", hot_values)
    unmatched = join_hot_values(left, distinct_keys, key, "left_anti", hot_values)
    return matched.select(*columns), unmatched.select(*columns)


def flag_match(left: DataFrame, keys: DataFrame, flag: str, key: str = "vin",
               hot_values=DEFAULT_HOT_VINS) -> DataFrame:
    """``left`` with a boolean ``flag``: whether its key is among ``keys``; one join, no fan-out."""
    marks = keys.select(key).distinct().withColumn(flag, F.lit(True))
    joined = join_hot_values(left, marks, key, "left", hot_values)
    return joined.select(*left.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def hot_keys(df: DataFrame, on, min_rows: int) -> list[int]:
    """Hashes of the key values that hold at least ``min_rows`` rows, the largest first.

    One pass fills a frequent-items sketch in each task and merges them, so memory doesn't depend on the
    number of keys. Keys with more rows than about 4 in ``TRACKED_KEYS`` of all are never missed.
    """
    on = [on] if isinstance(on, str) else list(on)
    top = F.expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {TRACKED_KEYS})")
    return [t["item"] for t in df.select(F.xxhash64(*on).alias("key")).agg(top).first()[0] if t["count"] >= min_rows]


def split_hot_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                   min_rows: int = HOT_KEY_MIN_ROWS, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join where keys holding at least ``min_rows`` rows of ``left`` are found and salted.

    With no hot key the plain join runs. A key whose hash equals a hot one's is salted too, which
    changes no row.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a hot-key split: {how}")
    hot = hot_keys(left, on, min_rows)
    if not hot:
        return left.join(right, on, how)
    is_hot = F.xxhash64(*on).isin(hot)
    return salted_join(left, right, on, how, is_hot, is_hot, salts)
