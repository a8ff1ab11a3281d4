"""Hot-key joins give the same rows as plain semi and anti joins, hot key present or not."""

from __future__ import annotations

import pytest

from vinrecon.operators.skew import flag_match, hot_keys, match_split


@pytest.mark.parametrize("register", [["", "A", "A", "C"], ["A", "C"]])
def test_match_split_equals_plain_joins(spark, register):
    left = spark.createDataFrame([(i, k) for i, k in enumerate([""] * 50 + ["A", "B", None, "C", ""])],
                                 "id int, vin string")
    keys = spark.createDataFrame([(k,) for k in register], "vin string")
    matched, unmatched = match_split(left, keys)
    plain_m = left.join(keys.distinct(), "vin", "left_semi")
    plain_u = left.join(keys.distinct(), "vin", "left_anti")
    assert sorted(r.id for r in matched.collect()) == sorted(r.id for r in plain_m.collect())
    assert sorted(r.id for r in unmatched.collect()) == sorted(r.id for r in plain_u.collect())
    assert matched.columns == left.columns
    flagged = flag_match(left, keys, "hit")
    assert flagged.count() == left.count()


def test_hot_keys_are_found_among_many(spark):
    many = spark.range(200_000).selectExpr("CASE WHEN id % 3 = 0 THEN '' WHEN id % 50 = 1 THEN NULL ELSE concat('V', id) END AS vin")
    hashes = [r[0] for r in spark.sql("SELECT xxhash64(vin) FROM VALUES (''), (CAST(NULL AS STRING)) AS t(vin)").collect()]
    assert hot_keys(many, "vin", 1_000) == hashes
    assert hot_keys(many, ["vin"], 10_000) == hashes[:1] and hot_keys(many.limit(0), "vin", 1) == []


def test_hot_buyer_split_gives_the_same_profile(spark):
    from tests.conftest import data_root, rows_of
    from vinrecon.plans.profile import PROFILE_COLUMNS, customer_profile
    from vinrecon.sources.tables import load_master_tables

    masters = load_master_tables(spark, str(data_root() / "odd"))
    plain = customer_profile(masters).toPandas()
    split = customer_profile(masters, hot_key_min_rows=2).toPandas()
    assert rows_of(split, PROFILE_COLUMNS) == rows_of(plain, PROFILE_COLUMNS)


def test_split_hot_join_matches_plain_join(spark):
    from vinrecon.operators.skew import split_hot_join

    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(60)], "id int, k string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k3", 3), ("zz", 4)], "k string, v int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(tuple(r) for r in split_hot_join(left, right, ["k"], how, min_rows=5).collect())
        want = sorted(tuple(r) for r in left.join(right, ["k"], how).collect())
        assert got == want, how


def test_salted_run_equals_plain_run_when_the_register_has_blank_vins(spark):
    from datetime import date

    from pyspark.sql import functions as F

    from tests.conftest import data_root, rows_of
    from vinrecon.plans.reconcile import reconcile_runs
    from vinrecon.schemas import FEED_COLUMNS
    from vinrecon.sources.tables import load_reconcile_inputs

    inputs = load_reconcile_inputs(spark, str(data_root() / "odd"))
    # made-up register rows for the blank vin, so blank-vin feed and backlog rows find partners
    blanks = spark.createDataFrame([("", date(2025, 12, 1)), ("", None), ("", date(2025, 12, 1))],
                                   "vin string, delivered_on date")
    register = inputs.deliveries.unionByName(blanks)
    runs = spark.createDataFrame([(0, date(2026, 1, 1))], "run_idx int, run_date date")
    feed = inputs.feed.withColumn("run_idx", F.hash("vin") * 0)
    results = [reconcile_runs(feed, runs, inputs.backlog, register, inputs.resend_requests, 90, n_runs=1, hot_vins=h)
               for h in (("",), ())]
    salted, plain = results
    assert rows_of(salted.run_output().toPandas(), FEED_COLUMNS) == rows_of(plain.run_output().toPandas(), FEED_COLUMNS)
    assert rows_of(salted.statuses().toPandas(), ["vin", "status"]) == rows_of(plain.statuses().toPandas(), ["vin", "status"])
    cols = [*FEED_COLUMNS, "processed"]
    assert rows_of(salted.next_backlog().toPandas(), cols) == rows_of(plain.next_backlog().toPandas(), cols)
    assert salted.run_output().where(F.col("vin") == "").count() > 0
