"""Feed files with their delivered column names, extra columns and empty files."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F

from tests.conftest import data_root, duck_views, rows_of
from vinrecon.plans.daily import StateStore
from vinrecon.plans.reconcile import reconcile_run
from vinrecon.schemas import EXTERNAL_FEED_NAMES, FEED_COLUMNS
from vinrecon.session import new_work_dir
from vinrecon.sources import fs
from vinrecon.sources.feed_csv import read_external_feed, read_feed, to_external_names, write_feed
from vinrecon.sources.tables import load_reconcile_inputs


def test_delivered_names_round_trip(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    rows = inputs.feed.select(*FEED_COLUMNS)
    path = tempfile.mkdtemp(prefix="ext-feed-") + "/feed"
    write_feed(to_external_names(rows), path, dedupe=False)
    file_columns = [EXTERNAL_FEED_NAMES.get(c, c) for c in FEED_COLUMNS]
    back = read_external_feed(spark, path, file_columns, multi_line=True)
    assert back.columns == list(FEED_COLUMNS)
    assert rows_of(back.toPandas(), FEED_COLUMNS) == rows_of(rows.toPandas(), FEED_COLUMNS)


def test_extra_feed_column_passes_through_a_run(spark):
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    from pyspark.sql import functions as F

    feed = inputs.feed.withColumn("dealer_note", F.concat(F.lit("note-"), F.col("vin")))
    result = reconcile_run(feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, date(2026, 1, 1), 90)
    out = result.run_output()
    assert out.columns == [*FEED_COLUMNS, "dealer_note"]
    from_feed = out.where(F.col("dealer_note").isNotNull())
    assert from_feed.where(F.col("dealer_note") != F.concat(F.lit("note-"), F.col("vin"))).count() == 0
    assert "dealer_note" in result.next_backlog().columns


def test_empty_feed_file_gives_a_backlog_only_run(spark):
    folder = tempfile.mkdtemp(prefix="empty-feed-")
    with open(f"{folder}/feed_20260101.csv", "w", encoding="utf-8") as fh:
        fh.write(";".join(FEED_COLUMNS) + "\n")
    feed = read_feed(spark, folder, FEED_COLUMNS)
    assert feed.count() == 0 and feed.columns == list(FEED_COLUMNS)
    inputs = load_reconcile_inputs(spark, str(data_root() / "sf0.001"))
    result = reconcile_run(feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, date(2026, 1, 1), 90)
    assert result.next_backlog().count() == inputs.backlog.count()
    sent = {r.vin for r in result.run_output().select("vin").collect()}
    assert sent and sent <= {r.vin for r in inputs.backlog.where("NOT processed").select("vin").collect()}


def test_profile_takes_showroom_names_when_given(spark):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from vinrecon.plans.profile import customer_profile
    from vinrecon.sources.tables import load_master_tables

    masters = load_master_tables(spark, str(data_root() / "sf0.001"))
    # made-up showroom register for the test: one name per showroom id seen in the vehicles
    ids = masters.vehicles.select("showroom_id").where(F.col("showroom_id").isNotNull()).distinct()
    showrooms = ids.withColumn("showroom_name", F.concat(F.lit("SALA "), F.col("showroom_id").cast("string")))
    showrooms = showrooms.withColumn("bir_code", F.concat(F.lit("BIR"), F.col("showroom_id").cast("string")))
    with_names = customer_profile(replace(masters, showrooms=showrooms)).toPandas()
    without = customer_profile(replace(masters, showrooms=None)).toPandas()
    assert len(with_names) == len(without)
    handed = with_names[with_names["brand"] == "REN"]
    waiting = with_names[with_names["brand"] == " "]
    assert handed["showroom_name"].dropna().str.startswith("SALA ").all()
    assert (waiting["showroom_name"] == "no value").all()
    assert handed["dealer_code"].str.match(r"BIR\d+$|^ $").all()
    assert without.loc[without["brand"] == "REN", "showroom_name"].isna().all()


def test_profile_reads_the_folders_showrooms_and_departments(spark):
    from vinrecon.plans.profile import customer_profile
    from vinrecon.sources.tables import load_master_tables

    folder = data_root() / "sf0.01"
    masters = load_master_tables(spark, str(folder))
    con = duck_views(folder)
    con.execute(f"CREATE VIEW departments AS SELECT * FROM read_parquet('{folder}/departments.parquet')")
    want = con.execute("""
        SELECT DISTINCT v.vin, coalesce(s.bir_code, ' ') AS dealer_code, s.showroom_name
        FROM vehicles v LEFT JOIN showrooms s USING (showroom_id)
        JOIN customers c ON c.customer_id = v.customer_id AND c.id_type = v.id_type
        JOIN cities USING (city_code) JOIN departments USING (department_code)
        WHERE v.handover_at IS NOT NULL""").df()
    got = customer_profile(masters).where("brand = 'REN'").select("vin", "dealer_code", "showroom_name").distinct().toPandas()
    columns = ["vin", "dealer_code", "showroom_name"]
    assert len(got) and set(rows_of(got, columns)) <= set(rows_of(want, columns))


def test_feed_binds_columns_by_header(spark):
    # made-up feed: reordered columns, one more than the rules know, and a line break inside quotes
    folder = new_work_dir(spark, "reordered")
    fs.write_text(spark, f"{folder}/feed_20260101.csv", 'vehicle_type;extra;vin\nVP;"two\nlines";V1\n')
    row = read_feed(spark, folder, FEED_COLUMNS, multi_line=True).first()
    assert (row["vin"], row["vehicle_type"], row["extra"], row["email"]) == ("V1", "VP", "two\nlines", None)


def test_files_with_differing_headers_read_together(spark):
    # made-up feed files: another column order, delivered names, and a column that only one file has
    folder = new_work_dir(spark, "mixed-headers")
    fs.write_text(spark, f"{folder}/feed_20260101.csv", "vin;vehicle_type\nV1;VP\n")
    fs.write_text(spark, f"{folder}/feed 2+3.csv", "note;SDI_VHCL.VHCL_TYP_CD;SDI_VHCL.VIN\nnew;VU;V2\n")
    fs.write_text(spark, f"{folder}/feed_20260104.csv", "")
    rows = read_feed(spark, folder, FEED_COLUMNS).select("vin", "vehicle_type", "note", "email").collect()
    assert sorted(map(tuple, rows)) == [("V1", "VP", None, None), ("V2", "VU", "new", None)]


def test_commit_markers(spark):
    store = StateStore(spark, new_work_dir(spark, "markers"))
    store.commit("dealer.20260101", {"backlog": "a"})
    assert store.committed("20260101") is None and store.committed("dealer.20260101")["backlog"] == "a"
    fs.write_text(spark, f"{store.root}/commits/000000000002.20260102.json", "")  # as a crash may leave it
    assert store.latest()["backlog"] == "a" and store.committed("20260102") is None
    assert store.commit("20260102", {"backlog": "b"})["seq"] == 3 and store.latest_backlog() == "b"


def test_report_statuses_hold_every_non_private_vin(spark):
    vins = [f"V{i:04d}" for i in range(700)]
    backlog = spark.createDataFrame([(v, "VU", False) for v in vins], "vin string, vehicle_type string, processed boolean")
    for name in FEED_COLUMNS:
        backlog = backlog if name in backlog.columns else backlog.withColumn(name, F.lit(""))
    register = spark.createDataFrame([(v, date(2025, 12, 1)) for v in vins + vins[:5]], "vin string, delivered_on date")
    requests = spark.createDataFrame([], "vin string, requested_at timestamp, requested_by string")
    result = reconcile_run(backlog.select(*FEED_COLUMNS).limit(0), backlog, register, requests, date(2026, 1, 1), 90)
    assert result.statuses(cap=None).count() == 700
    # The first 500 rows hold five vins twice.
    assert result.statuses().count() == 495
