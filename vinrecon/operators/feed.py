"""Feed operators: normalisation, the delivery split, date correction, the consent rule and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    blank_null,
    date_text,
    integer_code,
    is_day_text,
    is_day_time_text,
    noon_text,
    override_condition,
)
from ..schemas import CHANNEL_CONSENTS, CODE_COLUMNS, PUBLIC_TYPE, STATE_COLUMN, feed_columns_of
from .skew import DEFAULT_HOT_VINS, join_hot_values, match_split

# Feed dates that a register delivery date replaces, and the one that takes its noon form.
DAY_DATE_COLUMNS: tuple[str, ...] = ("valid_from", "delivery_date", "survey_consent_date")
NOON_DATE_COLUMN = "last_update"


def normalize_feed(df: DataFrame, code_columns=CODE_COLUMNS) -> DataFrame:
    """Null feed values become ``''`` and integer codes lose their float tail.

    Only content columns change; ``source_file``, ``received_at`` and other arrival columns, and
    any column no rule names, keep their position and type. Code columns absent from the frame
    are skipped.
    """
    content = set(feed_columns_of(df.columns))
    exprs = []
    for name in df.columns:
        if name not in content:
            exprs.append(F.col(name))
        elif name in code_columns:
            exprs.append(integer_code(name).alias(name))
        else:
            exprs.append(blank_null(name).alias(name))
    return df.select(*exprs)


def with_pending_flag(df: DataFrame) -> DataFrame:
    """Add the backlog state flag, false (pending)."""
    return df.withColumn(STATE_COLUMN, F.lit(False))


def delivered_keys(deliveries: DataFrame, keys: DataFrame, key: str = "vin") -> DataFrame:
    """Distinct register keys that also appear in ``keys``, whatever the delivery date.

    Both sides are reduced to distinct keys before the join, so a key repeated on either side
    (the blank vin of the feed) costs one row per task, not one row per repeat.
    """
    register = deliveries.select(key).distinct()
    return register.join(keys.select(key).distinct(), key, "left_semi")


def split_by_match(feed: DataFrame, deliveries: DataFrame, key: str = "vin",
                   hot_values=DEFAULT_HOT_VINS) -> tuple[DataFrame, DataFrame]:
    """(delivered, undelivered): a partition of the feed by presence of its key in the register.

    Semi and anti joins never multiply rows, however often a key repeats in the register. The
    register side is reduced to its distinct keys before the shuffle, and rows with a hot key
    value (the blank vin) are matched without one.
    """
    return match_split(feed, deliveries, key, hot_values)


def delivery_dates(deliveries: DataFrame, keys: DataFrame | None = None, key: str = "vin") -> DataFrame:
    """Register rows as day text and noon text, optionally restricted to ``keys``; repeats kept."""
    rows = deliveries if keys is None else deliveries.join(keys.select(key).distinct(), key, "left_semi")
    return rows.select(
        key,
        "delivered_on",
        date_text("delivered_on").alias("date_text"),
        noon_text("delivered_on").alias("noon_text"),
    )


def overwrite_dates(rows: DataFrame, deliveries: DataFrame, key: str = "vin",
                    known: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (feed row, register row of its key), dates replaced by the register's.

    The three day columns take ``dd/MM/yyyy`` and ``last_update`` takes the noon form. A null
    register date keeps the row's own values. Rows without a register entry drop out. ``known``, a
    condition over both sides' columns, limits which register rows count for a feed row. ``keep`` names
    register columns to carry along.
    """
    dated = join_hot_values(rows, deliveries, key, "inner")
    if known is not None:
        dated = dated.where(known)
    return _take_date(dated, rows.columns, keep)


def spread_dates(rows: DataFrame, dates: str) -> DataFrame:
    """One row per (feed row, date in its array ``dates``), dates replaced as :func:`overwrite_dates` does."""
    columns = [c for c in rows.columns if c != dates]
    return _take_date(rows.select(*columns, F.explode(dates).alias("delivered_on")), columns)


def _take_date(dated: DataFrame, columns, keep: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` with the dates that ``delivered_on`` replaces, unless it is null."""
    dated = dated.withColumns({"date_text": date_text("delivered_on"), "noon_text": noon_text("delivered_on")})
    replaced = {c: F.coalesce(F.col("date_text"), F.col(c)) for c in DAY_DATE_COLUMNS if c in columns}
    if NOON_DATE_COLUMN in columns:
        replaced[NOON_DATE_COLUMN] = F.coalesce(F.col("noon_text"), F.col(NOON_DATE_COLUMN))
    return dated.withColumns(replaced).select(*columns, *keep)


def date_changes(rows: DataFrame, deliveries: DataFrame, key: str = "vin") -> DataFrame:
    """(key, column_name, old_value, new_value) of each date that a register row replaces by another text.

    Rows are reduced to their distinct dates first. A null old value differs from any text.
    """
    columns = [NOON_DATE_COLUMN, *DAY_DATE_COLUMNS]
    dates = delivery_dates(deliveries.where(F.col("delivered_on").isNotNull())).distinct()
    dated = join_hot_values(rows.select(key, *columns).distinct(), dates, key, "inner")
    changes = []
    for name in columns:
        new = F.col("noon_text" if name == NOON_DATE_COLUMN else "date_text")
        change = F.struct(F.lit(name).alias("column_name"), F.col(name).alias("old_value"), new.alias("new_value"))
        changes.append(F.when(~F.col(name).eqNullSafe(new), change))
    return dated.select(key, F.explode(F.array_compact(F.array(*changes))).alias("change")).select(key, "change.*")


def changed_keys(df: DataFrame, key: str = "vin") -> DataFrame:
    """Distinct keys of rows that the survey-consent override is about to change."""
    return df.where(override_condition()).select(key).distinct()


def override_consent(df: DataFrame) -> DataFrame:
    """Survey consent 'N' becomes 'Y' on private vehicles with all four channel consents 'Y'."""
    return df.withColumn("survey_consent", F.when(override_condition(), F.lit("Y")).otherwise(F.col("survey_consent")))


def drop_public(df: DataFrame) -> DataFrame:
    """Remove public-service vehicles ('VU' exactly); blank, null and other types stay."""
    return df.where(~F.col("vehicle_type").eqNullSafe(PUBLIC_TYPE))


def dedupe(df: DataFrame, columns=None) -> DataFrame:
    """Rows equal in every given column (all by default) collapse to one; a key may still repeat."""
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


# Row defects that send a feed row to quarantine.
DEFECTS: tuple[str, ...] = ("blank_vin", "bad_type", "bad_flag", "bad_date", "bad_phone")


def row_defects(df: DataFrame, explode: bool = True) -> DataFrame:
    """One row per (feed row, defect) on normalised rows; clean rows give nothing.

    The checks are column expressions gathered into an array and exploded, so every row is tested
    once in a single pass with no shuffle.
    """
    flags = ("consent_email", "consent_post", "consent_phone", "consent_sms", "survey_consent")
    day_ok = [(F.col(c) == "") | is_day_text(c) for c in DAY_DATE_COLUMNS]
    checks = {
        "blank_vin": F.trim(F.col("vin")) == "",
        "bad_type": ~F.col("vehicle_type").isin("VP", "VU", ""),
        "bad_flag": _any(~F.col(c).isin("Y", "N") for c in flags),
        "bad_date": _any(~ok for ok in day_ok)
        | ~((F.col(NOON_DATE_COLUMN) == "") | is_day_time_text(NOON_DATE_COLUMN)),
        "bad_phone": _any(~((F.col(c) == "") | F.col(c).rlike(r"^[0-9]+\z")) for c in ("phone_1", "phone_2")),
    }
    defects = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in checks.items()]))
    if not explode:
        return df.withColumn("defects", defects)
    return df.withColumn("defect", F.explode(defects))


def quarantine_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, defects): rows with no defect unchanged, and one row per (row, defect).

    The defects are computed once per row; a row goes on when its defect list is empty.
    """
    checked = row_defects_listed(df)
    valid = checked.where(F.size("defects") == 0).drop("defects")
    defects = checked.where(F.size("defects") > 0).withColumn("defect", F.explode("defects")).drop("defects")
    return valid, defects


def write_validated(df: DataFrame, path: str) -> None:
    """Check every row once and write it under ``path/quarantined=true`` (with its defects) or
    ``path/quarantined=false`` (unchanged), in a single pass."""
    checked = row_defects_listed(df).withColumn("quarantined", F.size("defects") > 0)
    checked.write.mode("overwrite").partitionBy("quarantined").parquet(path)


def read_validated(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """(quarantine, valid) from a folder written by ``write_validated``: one row per (row,
    defect) in the quarantine, the rows without defects unchanged."""
    table = spark.read.parquet(path).withColumn("quarantined", F.col("quarantined").cast("boolean"))
    quarantine = table.where(F.col("quarantined")).withColumn("defect", F.explode("defects")).drop("defects", "quarantined")
    valid = table.where(~F.col("quarantined")).drop("defects", "quarantined")
    return quarantine, valid


def row_defects_listed(df: DataFrame) -> DataFrame:
    """Each row with ``defects``, the array of its defect names (empty when clean)."""
    return row_defects(df, explode=False)


def _any(conds) -> F.Column:
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


__all__ = [
    "CHANNEL_CONSENTS", "DAY_DATE_COLUMNS", "DEFECTS", "NOON_DATE_COLUMN", "changed_keys", "dedupe",
    "delivered_keys", "delivery_dates", "drop_public", "normalize_feed", "override_consent", "overwrite_dates",
    "quarantine_split", "read_validated", "row_defects", "split_by_match", "spread_dates", "with_pending_flag", "write_validated",
]
