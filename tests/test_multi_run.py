"""The set-based multi-run engine equals running every file one after another."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from tests.sequential_runs import all_runs
from vinrecon.jobs import reconcile as jr
from vinrecon.plans import reconcile
from vinrecon.plans.reconcile import once_per_run, read_output, reconcile_files, reconcile_run, write_output
from vinrecon.plans.rerun import RunArchive
from vinrecon.schemas import BACKLOG_SCHEMA, FEED_COLUMNS
from vinrecon.session import new_work_dir
from vinrecon.sources.feed_csv import file_date
from vinrecon.sources.tables import load_reconcile_inputs, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_file_as_a_run_matches_sequential_runs(spark, scale):
    tables = str(data_root() / scale)
    inputs = load_reconcile_inputs(spark, tables)
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    got = result.output_rows().toPandas()
    want, final_backlog = all_runs(inputs.feed.toPandas(), inputs.backlog.toPandas(), inputs.deliveries.toPandas(),
                                   inputs.resend_requests.toPandas())
    columns = ["run_date", *FEED_COLUMNS]
    assert rows_of(got, columns) == rows_of(want, columns)
    next_backlog = result.next_backlog().toPandas()
    assert rows_of(next_backlog, [*FEED_COLUMNS, "processed"]) == rows_of(final_backlog, [*FEED_COLUMNS, "processed"])


def _frames(spark, tables, *names):
    return [read_table(spark, tables, n).toPandas() for n in names]


def test_backlog_after_a_middle_run(spark):
    tables = str(data_root() / "odd")
    _, want = all_runs(*_frames(spark, tables, "survey_feed", "backlog", "deliveries", "resend_requests"),
                       until=date(2025, 6, 30))
    columns = [*FEED_COLUMNS, "processed"]
    assert rows_of(jr.backlog_at_run(spark, tables).toPandas(), columns) == rows_of(want, columns)
    before = jr.backlog_at_run(spark, tables, date(1999, 1, 1)).toPandas()
    assert rows_of(before, columns) == rows_of(read_table(spark, tables, "backlog").toPandas(), columns)


def test_served_rows_are_closed_once(spark):
    tables = str(data_root() / "odd")
    _, want = all_runs(*_frames(spark, tables, "survey_feed", "backlog", "deliveries", "resend_requests"),
                       close_served=True)
    columns = [*FEED_COLUMNS, "processed", "closed_on", "closed_by"]
    assert rows_of(jr.close_served(spark, tables).toPandas(), columns) == rows_of(want, columns)


def test_runs_see_the_register_of_their_day(spark):
    tables = str(data_root() / "odd")
    feed, backlog, arrivals, requests = _frames(spark, tables, "survey_feed", "backlog", "delivery_arrivals",
                                                "resend_requests")
    arrivals["arrived_on"] = arrivals["source_file"].map(
        lambda f: datetime.strptime(re.search(r"\d{8}", f)[0], "%Y%m%d").date())
    requests["requested_on"] = requests["requested_at"].dt.date
    want, _ = all_runs(feed, backlog, arrivals, requests)
    columns = ["run_date", *FEED_COLUMNS]
    assert rows_of(jr.arriving_register(spark, tables).toPandas(), columns) == rows_of(want, columns)

    sent = want.groupby("vin")["run_date"].agg(["min", "max", "nunique"])
    history = jr.send_history(spark, tables).toPandas().set_index("vin")
    assert set(history.index) == set(feed["vin"].fillna("")) | set(want["vin"])
    for vin, row in history.iterrows():
        assert row["runs_sent"] == (sent["nunique"][vin] if vin in sent.index else 0)
        if vin in sent.index:
            assert (row["first_sent"], row["last_sent"]) == (sent["min"][vin], sent["max"][vin])


def test_a_row_goes_out_once_per_run(spark):
    # made-up sendings: A on single runs and on two spans that overlap, B on a span only, C on single runs only
    rows = [("A", 2, None, None), ("A", 9, None, None), ("A", 9, None, None), ("A", None, 1, 4), ("A", None, 3, 4),
            ("B", None, 5, 6), ("C", 0, None, None)]
    sendings = spark.createDataFrame(rows, "vin string, run_idx int, first_idx int, last_idx int")
    got = sorted((r.vin, r.run_idx) for r in once_per_run(sendings, ["vin"]).collect())
    assert got == [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("A", 9), ("B", 5), ("B", 6), ("C", 0)]


def test_a_task_writes_few_rows_whatever_the_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "ROWS_PER_WRITER", 200, raising=False)
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, 90)
    path = new_work_dir(spark, "output")
    write_output(result, path)
    written = read_output(spark, path, result.columns)
    assert rows_of(written.toPandas(), written.columns) == rows_of(result.output_rows().toPandas(), written.columns)
    task = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)
    assert written.groupBy(task).count().agg(F.max("count")).first()[0] <= 600


def _scenario(spark):
    """Seven vins over three runs; register rows and requests as they stand after the first run."""
    base = {c: "Y" for c in FEED_COLUMNS}
    base.update(survey_consent="Y", phone_1="", phone_2="", delivery_dealer="1", selling_dealer="1",
                last_update="01/03/2024 08:00:00", valid_from="01/03/2024", delivery_date="", survey_consent_date="",
                first_name="X", last_name="Y", email="", model_label="", remarks="")
    types = {"A": "VP", "B": "VU", "C": "VP", "D": "VP", "E": "VU", "F": "VP", "G": "VP"}
    feed_rows = [dict(base, vin=v, vehicle_type=t, source_file="feed_20240310.csv") for v, t in types.items()]
    feed = spark.createDataFrame(feed_rows).select("source_file", *FEED_COLUMNS)
    register = spark.createDataFrame(
        [("A", date(2024, 3, 5)), ("B", date(2024, 3, 5)), ("C", date(2024, 3, 15)), ("D", date(2024, 1, 1)),
         ("E", date(2024, 3, 15)), ("G", date(2024, 3, 15))], "vin string, delivered_on date")
    requests = spark.createDataFrame([("F",), ("G",)], "vin string")
    return feed, register, requests


def test_three_run_scenario(spark):
    feed, register, requests = _scenario(spark)
    empty_backlog = spark.createDataFrame([], BACKLOG_SCHEMA)
    first_register = register.where(F.col("vin").isin("A", "B"))
    run1 = reconcile_run(feed, empty_backlog, first_register, requests.where(F.col("vin") == "F"), date(2024, 3, 10), 30)
    statuses1 = {(r.vin, r.status) for r in run1.statuses().collect()}
    assert statuses1 == {("A", "Si"), ("B", "Si"), ("C", "No"), ("D", "No"), ("E", "No"), ("F", "No"), ("F", "Reenvio"),
                         ("G", "No")}
    assert sorted(r.vin for r in run1.run_output().collect()) == ["A", "F"]
    backlog1 = run1.next_backlog().cache()

    no_feed = feed.limit(0)
    run2 = reconcile_run(no_feed, backlog1, register, requests, date(2024, 3, 20), 30)
    statuses2 = {(r.vin, r.status) for r in run2.statuses().collect()}
    assert statuses2 == {("C", "Procesado"), ("E", "Si"), ("F", "Reenvio"), ("G", "Procesado")}
    assert sorted(r.vin for r in run2.run_output().collect()) == ["C", "F", "G"]
    backlog2 = run2.next_backlog().cache()

    run3 = reconcile_run(no_feed, backlog2, register, requests, date(2024, 3, 21), 30)
    statuses3 = {(r.vin, r.status) for r in run3.statuses().collect()}
    assert statuses3 == {("E", "Si"), ("F", "Reenvio")}
    closed = {r.vin for r in run3.next_backlog().collect() if r.processed}
    still_open = {r.vin for r in run3.next_backlog().collect() if not r.processed}
    assert closed == {"C", "G"} and still_open == {"D", "E", "F"}


def test_corrected_files_replace_their_runs_and_all_later_ones(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    first = date(2025, 11, 1)
    resent = file_date(F.col("source_file")).between(first, date(2025, 11, 30))
    corrected = inputs.feed.withColumn(
        "vehicle_type", F.when(resent & (F.col("vehicle_type") == "VU"), "VP").otherwise(F.col("vehicle_type")))
    archive = RunArchive(spark, new_work_dir(spark, "archive"))
    archive.run_from(inputs)
    before = set(archive.outputs(FEED_COLUMNS).inputFiles())
    for _ in range(2):  # a correction that comes in twice changes nothing more
        archive.run_from(replace(inputs, feed=corrected), first=first)
    got = archive.outputs(FEED_COLUMNS)
    want, _ = all_runs(corrected.toPandas(), inputs.backlog.toPandas(), inputs.deliveries.toPandas(),
                       inputs.resend_requests.toPandas())
    columns = ["run_date", *FEED_COLUMNS]
    assert rows_of(got.toPandas(), columns) == rows_of(want, columns)
    assert before < set(got.inputFiles())  # the files of earlier runs are still those first written
