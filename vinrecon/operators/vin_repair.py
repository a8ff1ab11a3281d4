"""Find the vehicle that a mistyped vin means: the one known vin a single typing error away.

Two vins one error apart become equal once a fitting character of each is left out, or one of them already
is the other without a character. So both sides are spread into these shortened forms, meet on them in
an equi-join, and only pairs that meet are compared. Known vins that no shortened feed vin meets drop
out early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skew import join_hot_values


def _shortened(vin: str) -> Column:
    """The vin itself and each form of it that lacks one character."""
    without = lambda at: F.concat(F.substring(vin, F.lit(1), at - 1), F.substring(vin, at + 1, F.length(vin)))
    return F.array_distinct(F.concat(F.array(vin), F.transform(F.sequence(F.lit(1), F.length(vin)), without)))


def one_error_apart(a: str, b: str) -> Column:
    """One character replaced, missing or extra, or two neighbouring characters swapped."""
    swapped = lambda at: F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)),
                                  F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a)))
    places = F.when(F.length(a) > 1, F.sequence(F.lit(1), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & F.exists(places, lambda at: swapped(at) == F.col(b)))


def suggest_vins(feed: DataFrame, known: DataFrame) -> DataFrame:
    """(vin, feed_rows, candidates, suggested_vin) of each feed vin that is not among the ``known`` ones.

    ``candidates`` counts the known vins one typing error away; only a single one is suggested. Characters
    compare exactly. Vins that are null or only spaces are left out on both sides.
    """
    named = F.trim("vin") != ""
    known = known.where(named).select("vin").distinct()
    unknown = feed.where(named).groupBy("vin").agg(F.count("*").alias("feed_rows")).join(known, "vin", "left_anti")
    meets = known.select(F.col("vin").alias("near"), F.explode(_shortened("vin")).alias("form"))
    pairs = unknown.select("vin", F.explode(_shortened("vin")).alias("form")).join(meets, "form").select("vin", "near").distinct()
    found = pairs.where(one_error_apart("vin", "near")).groupBy("vin").agg(
        F.count("*").alias("candidates"), F.min("near").alias("near"))
    return unknown.join(found, "vin", "left").select(
        "vin", "feed_rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("near")).alias("suggested_vin"))


def repair_vins(feed: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``feed`` with every vin that has a suggestion replaced by it."""
    fixes = suggestions.where(F.col("suggested_vin").isNotNull()).select("vin", "suggested_vin")
    return join_hot_values(feed, fixes, "vin", "left").withColumn("vin", F.coalesce("suggested_vin", "vin")).select(*feed.columns)
