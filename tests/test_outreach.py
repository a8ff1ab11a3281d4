"""Gaps, corrections and frequency of surveys against plain runs, one after another; vin repair; the forecast's quality."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root, rows_of
from tests.sequential_runs import all_runs
from vinrecon.jobs import outreach as jo
from vinrecon.jobs.identity import customer_identity_clusters
from vinrecon.jobs.masters import sales_with_buyer
from vinrecon.operators.vin_repair import repair_vins, suggest_vins
from vinrecon.schemas import FEED_COLUMNS


def _tables(scale="odd"):
    read = lambda name: pd.read_parquet(data_root() / scale / f"{name}.parquet")
    arrivals, requests = read("delivery_arrivals"), read("resend_requests")
    arrivals["arrived_on"] = pd.to_datetime(arrivals["source_file"].str.extract(r"(\d{8})")[0]).dt.date
    requests["requested_on"] = requests["requested_at"].dt.date
    return read("survey_feed"), read("backlog"), arrivals, requests


@pytest.fixture(scope="module")
def plain_runs():
    sent = []
    output, _ = all_runs(*_tables(), sent=sent)
    return output, sent


def test_missing_surveys(spark, plain_runs):
    feed, backlog, arrivals, _ = _tables()
    sales = spark.read.parquet(str(data_root() / "odd" / "vehicles.parquet"))
    from vinrecon.operators.masters import eligible_sales

    sales = eligible_sales(sales).where("handover_at is not null and service_type = 'PAR'").toPandas()
    last = plain_runs[0]["run_date"].max()
    last = max(last, pd.to_datetime(feed["source_file"].str.extract(r"(\d{8})")[0]).dt.date.max())
    known = set(arrivals[arrivals["delivered_on"].notna() & (arrivals["arrived_on"] <= last)]["vin"])
    rows = pd.concat([feed[["vin", "vehicle_type"]], backlog[["vin", "vehicle_type"]]])
    received, private = set(rows["vin"]), set(rows[rows["vehicle_type"] == "VP"]["vin"])
    served = set(plain_runs[0]["vin"]) | set(backlog[backlog["processed"]]["vin"])
    want = {(vin, day.date(), "not_received" if vin not in received else "not_private" if vin not in private else
             "not_delivered" if vin not in known else "outside_lookback")
            for vin, day in sales.groupby("vin")["handover_at"].min().items() if vin not in served}
    got = jo.missing_surveys(spark, str(data_root() / "odd")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_date_corrections(spark, plain_runs):
    """Run by run: whatever date is known by then and has not gone out yet is sent again."""
    arrivals = _tables()[2]
    dated = arrivals[arrivals["delivered_on"].notna()]
    entries = defaultdict(list)
    for vin, day, came in zip(dated["vin"], dated["delivered_on"], dated["arrived_on"]):
        entries[vin].append((day, came))
    latest, gone, want = {}, defaultdict(set), []
    for as_of, rows in plain_runs[1]:
        for vin, part in rows.groupby("vin"):
            latest[vin] = part
            gone[vin] |= {day for day, came in entries[vin] if came <= as_of}
        for vin, part in latest.items():
            for day in {day for day, came in entries[vin] if came <= as_of} - gone[vin]:
                text = day.strftime("%d/%m/%Y")
                want.append(part.assign(run_date=as_of, valid_from=text, delivery_date=text, survey_consent_date=text,
                                        last_update=text + " 12:00:00"))
                gone[vin].add(day)
    want = pd.concat(want).astype(object)
    want = want.where(want.notna(), None).drop_duplicates()
    got = jo.send_date_corrections(spark, str(data_root() / "odd")).toPandas()
    columns = ["run_date", *FEED_COLUMNS]
    assert len(want) and rows_of(got, columns) == rows_of(want, columns)


def test_contact_frequency(spark):
    tables = str(data_root() / "odd")
    output, _ = all_runs(*_tables(), close_served=True)
    clusters = {r.customer_code: r.cluster_id for r in customer_identity_clusters(spark, tables).collect()}
    owners = defaultdict(set)
    for r in sales_with_buyer(spark, tables).collect():
        owners[r.vin].add(clusters[r.customer_code])
    surveys = defaultdict(set)
    for vin, day in set(zip(output["vin"], output["run_date"])):
        for cluster in owners[vin]:
            surveys[cluster].add((vin, day))
    want = {(c, len({v for v, _ in pairs}), len(pairs),
             max(sum(timedelta(0) <= other - day < timedelta(30) for _, other in pairs) for _, day in pairs))
            for c, pairs in surveys.items()}
    got = jo.survey_contact_frequency(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _one_error(a, b):
    if len(a) == len(b):
        at = [k for k in range(len(a)) if a[k] != b[k]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_vins_with_typing_errors(spark):
    # made-up vins: every kind of error, two candidates, none, and vins that say nothing
    known = ["ABC123", "ABC124", "XYZ789", "QRS456", "A", "", None]
    sent = ["ABC132", "ABC12", "ABC125", "XYZ78", "XYZ7890", "xYZ789", "YXZ789", "QRS456 ", "QRS4S6", "QSR465", "B", "AB", "ABC123", " ", None, "B"]
    want = {(v, sent.count(v), len(near), near[0] if len(near) == 1 else None)
            for v in sent if v and v.strip() and v not in known for near in [[k for k in known if k and _one_error(v, k)]]}
    feed = spark.createDataFrame([(v, str(n)) for n, v in enumerate(sent)], "vin string, remarks string")
    found = suggest_vins(feed, spark.createDataFrame([(v,) for v in known], "vin string"))
    assert {tuple(r) for r in found.collect()} == want
    repaired = {r.remarks: r.vin for r in repair_vins(feed, found).collect()}
    fixes = {v: fix for v, _, _, fix in want if fix}
    assert repaired == {str(n): fixes.get(v, v) for n, v in enumerate(sent)}


def test_forecast_beats_one_chance_for_all(spark):
    arrivals = _tables("sf0.1")[2]
    first = arrivals.groupby("vin")["arrived_on"].min()
    got = jo.delivery_forecast(spark, str(data_root() / "sf0.1")).toPandas()
    assert got["vin"].is_unique and got["chance"].between(0, 1).all()
    came = got["vin"].map(first)
    assert not (came <= jo.FORECAST_DAY).any()
    came = came.map(lambda d: isinstance(d, date) and d <= jo.FORECAST_DAY + timedelta(30)).to_numpy(float)
    assert np.mean((got["chance"] - came) ** 2) <= 0.9 * np.var(came)
    assert abs(got["chance"].sum() - came.sum()) <= 0.15 * came.sum()
