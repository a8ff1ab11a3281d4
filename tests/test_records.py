"""The report's records and their history against reference SQL, and the backlog log against its snapshots."""

from __future__ import annotations

import re
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from tests.report_rows import records
from vinrecon.jobs.masters import report_record_history
from vinrecon.plans.backlog_log import BacklogLog
from vinrecon.plans.records import RECORD_COLUMNS, record_history, vehicle_records
from vinrecon.schemas import BACKLOG_SCHEMA, FEED_COLUMNS
from vinrecon.session import new_work_dir
from vinrecon.sources.tables import load_master_tables

COLUMNS = ["sale_vin", *RECORD_COLUMNS]


@pytest.fixture(scope="module")
def history(spark):
    """The updated store's history, which has to equal the one computed at once."""
    tables = str(data_root() / "odd")
    found = report_record_history(spark, tables).toPandas()
    whole = record_history(load_master_tables(spark, tables)).toPandas()
    assert rows_of(found, whole.columns) == rows_of(whole, whole.columns)
    return found


def test_records_of_all_vehicles(spark):
    masters = load_master_tables(spark, str(data_root() / "odd"))
    got = vehicle_records(masters, masters.vehicles).toPandas()
    assert len(got) and rows_of(got, COLUMNS) == rows_of(records(data_root() / "odd"), COLUMNS)


@pytest.mark.parametrize("day", [date(2024, 1, 20), date(2024, 9, 3), date(2025, 3, 31), date(2025, 12, 24), date(2031, 1, 1)])
def test_history_gives_the_records_of_any_day(history, day):
    held = history[(history["valid_from"] <= day) & (history["valid_to"].isna() | (history["valid_to"].fillna(day) >= day))]
    assert rows_of(held, COLUMNS) == rows_of(records(data_root() / "odd", day), COLUMNS)


def test_spans_of_a_record_lie_apart(history):
    spans = history.fillna({"valid_to": date(9999, 12, 31), "service_type": "none"}).sort_values([*COLUMNS, "valid_from"])
    again = spans[COLUMNS].eq(spans[COLUMNS].shift()).all(axis=1)
    gap = pd.to_datetime(spans["valid_from"].map(str)).sub(pd.to_datetime(spans["valid_to"].shift().map(str), errors="coerce"))
    assert (gap[again] > pd.Timedelta(days=1)).all()


def test_backlog_log_equals_snapshots(spark):
    # made-up rows of three vins, one without a vehicle type
    row = lambda vin, kind, processed=False: (vin, kind, *[""] * (len(FEED_COLUMNS) - 2), processed)
    table = lambda *rows: spark.createDataFrame(rows, BACKLOG_SCHEMA)
    now = lambda log, state: sorted((r.vin, r.vehicle_type or "-", r.processed) for r in log.rows(state).collect())
    log = BacklogLog(spark, new_work_dir(spark, "log"), compact_after=2)
    state = log.begin(table(row("A", "VP"), row("A", None), row("B", "VP", True), row("", "VP")))
    first = log.add(state, table(row("A", "VP"), row("", "VP")), table(row("A", "VU"), row("C", "VP", True), row("", "VP")))
    assert now(log, first) == [("", "VP", False), ("", "VP", True), ("A", "-", False), ("A", "VP", True),
                               ("A", "VU", False), ("B", "VP", True), ("C", "VP", True)]
    log.add(first, table(row("A", "VU")))  # a run that stops before its commit leaves this behind
    second = log.add(first, table(row("A", None)), table(row("D", "VP")).withColumn("note", F.lit("new")))
    assert second["base"] == 2 and now(log, first) != now(log, second)
    assert [(v, p) for v, _, p in now(log, second)] == [("", False), ("", True), ("A", True), ("A", True), ("A", False),
                                                        ("B", True), ("C", True), ("D", False)]
    assert {r.vin: r.note for r in log.rows(second).collect()}["D"] == "new"


def test_backlog_rows_meet_their_closings_without_being_sorted(spark):
    # made-up row of one vin
    rows = spark.createDataFrame([("A", "VP", *[""] * (len(FEED_COLUMNS) - 2), False)], BACKLOG_SCHEMA)
    log = BacklogLog(spark, new_work_dir(spark, "log"))
    state = log.add(log.begin(rows), rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as over tables too large to broadcast
        plan = log.rows(state)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert set(re.findall(r"(\w+Join) \[vin#", plan)) == {"ShuffledHashJoin"}
