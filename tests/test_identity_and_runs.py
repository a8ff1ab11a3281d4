"""Identity clusters against union-find, the person-type model on held-out rows, and restartable runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from vinrecon.operators.classifier import score_person_type, train_person_type
from vinrecon.operators.components import connected_components
from vinrecon.operators.identity import identity_clusters
from vinrecon.plans.daily import run_daily
from vinrecon.plans.reconcile import reconcile_run
from vinrecon.schemas import BACKLOG_SCHEMA, FEED_COLUMNS
from vinrecon.session import new_work_dir
from vinrecon.sources.tables import ReconcileInputs, load_reconcile_inputs


def _union_find_clusters(customers: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for code in customers["customer_code"]:
        parent.setdefault(int(code), int(code))
    by_key = {}
    for row in customers.itertuples(index=False):
        keys = [("id", row.id_type, row.customer_id)]
        if isinstance(row.email, str) and "@" in row.email.strip(" ").lower():
            keys.append(("mail", row.email.strip(" ").lower()))
        if isinstance(row.mobile, str):
            digits = "".join(ch for ch in row.mobile if ch in "0123456789")[:10]
            if len(digits) == 10:
                keys.append(("tel", digits))
        for k in keys:
            by_key.setdefault(k, []).append(int(row.customer_code))
    for codes in by_key.values():
        for c in codes[1:]:
            union(codes[0], c)
    return {c: find(c) for c in parent}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    customers = spark.read.parquet(str(data_root() / scale / "customers.parquet"))
    got = {r.customer_code: r.cluster_id for r in identity_clusters(customers).collect()}
    assert got == _union_find_clusters(customers.toPandas())


def test_identity_clusters_on_built_rows(spark):
    # made-up customers: 1-2 share an e-mail (case and spaces differ), 2-3 share a mobile, 4 alone,
    # 5 shares an id with 1 only under another id type, so it stays alone
    rows = [
        (1, "A1", 1, " Ana@X.com ", "3001112222"),
        (2, "B2", 1, "ana@x.com", "300-111-3333"),
        (3, "C3", 1, None, "(300) 111-3333"),
        (4, "D4", 1, "no-at-sign", "12345"),
        (5, "A1", 2, "", None),
    ]
    df = spark.createDataFrame(rows, "customer_code long, customer_id string, id_type int, email string, mobile string")
    got = {r.customer_code: r.cluster_id for r in identity_clusters(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_long_chain_of_customers_is_one_group(spark):
    # made-up customers: each shares an e-mail with the one before and a mobile with the one after
    order = [(i * 97) % 251 for i in range(251)]
    rows = [(code, f"id{code}", 1, f"m{(i + 1) // 2}@x.com", f"300{i // 2:07d}") for i, code in enumerate(order)]
    df = spark.createDataFrame(rows, "customer_code long, customer_id string, id_type int, email string, mobile string")
    assert {r.cluster_id for r in identity_clusters(df).collect()} == {0}


def test_components_ignore_null_ends_and_repeats(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("b", "a"), ("a", "b"), ("c", None), ("c", "c")], "src string, dst string")
    assert sorted(map(tuple, connected_components(nodes, edges).collect())) == [("a", "a"), ("b", "a"), ("c", "c")]


def test_person_type_model_holds_out(spark):
    customers = spark.read.parquet(str(data_root() / "sf0.01" / "customers.parquet"))
    labelled = customers.where(F.col("person_type").isin(1, 2))
    train, held = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = score_person_type(train_person_type(train), held.dropDuplicates(["customer_code"]))
    joined = scored.join(held.dropDuplicates(["customer_code"]).select("customer_code", "person_type"), "customer_code")
    accuracy = joined.select(F.avg((F.col("predicted_type") == F.col("person_type")).cast("double"))).first()[0]
    assert accuracy >= 0.9
    bad = scored.where((F.col("score") < 0) | (F.col("score") > 1)
                       | ((F.col("score") >= 0.5) != (F.col("predicted_type") == 2))).count()
    assert bad == 0


def test_daily_run_restarts_and_replays(spark):
    tables = str(data_root() / "sf0.001")
    inputs = load_reconcile_inputs(spark, tables)
    as_of = date(2026, 1, 1)
    expected = reconcile_run(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, as_of, 90)
    want_out = rows_of(expected.run_output().toPandas(), FEED_COLUMNS)
    want_backlog = rows_of(expected.next_backlog().toPandas(), [*FEED_COLUMNS, "processed"])

    state = new_work_dir(spark, "test-restart")
    run_daily(spark, inputs, state, "r1", as_of, stop_after="outputs")
    run_daily(spark, inputs, state, "r1", as_of, stop_after="backlog")
    done = run_daily(spark, inputs, state, "r1", as_of)
    assert not done.replayed
    assert rows_of(done.output().toPandas(), FEED_COLUMNS) == want_out
    assert rows_of(done.next_backlog().toPandas(), [*FEED_COLUMNS, "processed"]) == want_backlog

    again = run_daily(spark, inputs, state, "r1", as_of)
    assert again.replayed and again.entry["backlog"] == done.entry["backlog"]
    assert rows_of(again.output().toPandas(), FEED_COLUMNS) == want_out


def test_a_stopped_run_goes_on_after_its_outputs(spark):
    # made-up rows: A is delivered, B waits
    feed = spark.createDataFrame([{c: "x" for c in FEED_COLUMNS} | {"vin": vin, "vehicle_type": "VP"} for vin in "AB"])
    inputs = ReconcileInputs(feed.select(*FEED_COLUMNS), spark.createDataFrame([], BACKLOG_SCHEMA),
                             spark.createDataFrame([("A", date(2025, 12, 1))], "vin string, delivered_on date"),
                             spark.createDataFrame([], "vin string"))
    state, as_of = new_work_dir(spark, "test-goes-on"), date(2026, 1, 1)
    run = lambda given, **more: run_daily(spark, given, state, "r1", as_of, **more)
    first = run(inputs, stop_after="outputs").output()
    written = set(first.inputFiles())
    assert set(run(inputs, stop_after="backlog").output().inputFiles()) == written

    corrected = replace(inputs, feed=inputs.feed.withColumn("remarks", F.lit("corrected")))
    done = run(corrected)  # other rows came in before the run was committed
    assert [(r.vin, r.remarks) for r in done.output().collect()] == [("A", "corrected")]
    assert [(r.vin, r.remarks) for r in done.next_backlog().collect()] == [("B", "corrected")]
