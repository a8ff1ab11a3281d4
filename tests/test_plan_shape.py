"""Plan checks: no Cartesian products or nested-loop joins, no Python UDFs, filters reach the scan,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_root, rows_of
from vinrecon.jobs import reconcile as jr
from vinrecon.operators.feed import drop_public
from vinrecon.plans import reconcile
from vinrecon.plans.profile import customer_profile
from vinrecon.plans.reconcile import once_per_run, reconcile_files, survey_send_history
from vinrecon.plans.report import audit_report
from vinrecon.schemas import FEED_COLUMNS
from vinrecon.sources.tables import load_master_tables, load_reconcile_inputs, read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_multi_run_plan_has_no_forbidden_operators(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    for frame in (result.output_rows(), result.next_backlog(), result.dated_history()):
        plan = _plan(frame)
        assert not any(op in plan for op in FORBIDDEN)


def test_rows_are_spread_over_runs_after_the_last_shuffle(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    for frame in (result.output, once_per_run(result.sendings, ["vin"])):
        plan = _plan(frame)
        assert plan.index("Generate explode") < plan.index("Exchange")


def test_rows_meet_the_facts_of_their_vin_without_being_sorted(spark, monkeypatch):
    plans, staged = {}, reconcile.staged
    monkeypatch.setattr(reconcile, "staged", lambda df, purpose, *a: plans.update({purpose: _plan(df)}) or staged(df, purpose, *a))
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as over tables too large to broadcast
        reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert set(re.findall(r"(\w+Join) \[vin#", plans["reconcile-rows"])) == {"ShuffledHashJoin"}


def test_sent_rows_take_their_dates_without_another_join(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    assert "Join" not in _plan(result.output)
    assert "Join" not in _plan(result.changed_vins())


def test_report_records_meet_what_is_known_of_their_vin_in_one_join(spark):
    tables = str(data_root() / "sf0.001")
    masters, deliveries = load_master_tables(spark, tables), read_table(spark, tables, "deliveries")
    statuses = spark.createDataFrame([("V1", "Si")], "vin string, status string")
    joins = lambda df: len(re.findall(r"\bJoin ", df._jdf.queryExecution().optimizedPlan().toString()))
    assert joins(audit_report(masters, deliveries, statuses, statuses)) == joins(customer_profile(masters, statuses)) + 1


def test_send_history_keeps_one_row_per_vin(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", _plan(survey_send_history(inputs.feed, result)))
    assert keys and all(re.fullmatch(r"vin#\d+", key) for key in keys)


def test_filters_and_columns_reach_the_scan(spark):
    feed = read_table(spark, str(data_root() / "sf0.001"), "survey_feed")
    plan = _plan(drop_public(feed.select("vin", "vehicle_type")))
    assert "PushedFilters: [Not(EqualNullSafe(vehicle_type,VU))]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<vin:string,vehicle_type:string>" in scan


def test_results_do_not_depend_on_partitioning(spark):
    tables = str(data_root() / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = jr.corrected_feed(spark, tables).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = jr.corrected_feed(spark, tables).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows_of(few, FEED_COLUMNS) == rows_of(many, FEED_COLUMNS)


def test_output_has_no_public_rows_and_no_repeats(spark):
    out = jr.corrected_feed(spark, str(data_root() / "odd")).toPandas()
    assert not (out["vehicle_type"] == "VU").any()
    assert not out.astype(str).duplicated().any()


def test_processed_rows_never_reopen(spark):
    tables = str(data_root() / "odd")
    before = read_table(spark, tables, "backlog").where("processed").count()
    after = jr.next_backlog(spark, tables)
    assert after.where("processed").count() >= before
    assert after.count() >= read_table(spark, tables, "backlog").count()
