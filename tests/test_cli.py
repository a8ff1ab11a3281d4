"""The command line runs a job, a daily run and a stream of ';' feed files."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from vinrecon.__main__ import find_job, main
from vinrecon.operators.feed import normalize_feed
from vinrecon.plans.reconcile import reconcile_files
from vinrecon.schemas import FEED_COLUMNS
from vinrecon.sources.feed_csv import read_feed, write_feed
from vinrecon.sources.tables import load_reconcile_inputs
from vinrecon.streaming.delivery import delivered_reports
from vinrecon.streaming.reconcile import committed_outputs


def test_job_command_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-job-") + "/out"
    main(["job", "backlog_pending_summary", "--tables", str(data_root() / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == find_job("backlog_pending_summary")(spark, str(data_root() / "sf0.001")).count()


def test_daily_then_replay(spark, capsys):
    state = tempfile.mkdtemp(prefix="cli-daily-")
    args = ["daily", "--tables", str(data_root() / "sf0.001"), "--state", state, "--run-id", "d1", "--as-of", "2026-01-01"]
    main(args)
    main(args)
    assert capsys.readouterr().out.splitlines() == ["committed d1", "replayed d1"]


def test_stream_of_csv_files(spark):
    """Files in differing column orders give what one daily run each would deliver."""
    tables = data_root() / "sf0.001"
    feed = spark.read.parquet(str(tables / "survey_feed.parquet"))
    files = [r.source_file for r in feed.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    landing = Path(tempfile.mkdtemp(prefix="cli-landing-"))
    for turn, name in enumerate(files):
        part = tempfile.mkdtemp(prefix="cli-part-")
        columns = FEED_COLUMNS[::-1] if turn % 2 else FEED_COLUMNS
        write_feed(feed.where(F.col("source_file") == name).select(*columns).coalesce(1), part, dedupe=False)
        csv = next(Path(part).glob("part-*.csv"))
        csv.rename(landing / name)
    state = tempfile.mkdtemp(prefix="cli-stream-")
    main(["stream", "--tables", str(tables), "--landing", str(landing), "--state", state, "--format", "csv"])

    inputs = load_reconcile_inputs(spark, str(tables))
    batch = reconcile_files(feed.where(F.col("source_file").isin(files)), inputs.backlog, inputs.deliveries,
                            inputs.resend_requests, 90, close_served=True)
    columns = ["run_date", *FEED_COLUMNS]
    want = rows_of(batch.output_rows().toPandas(), columns)
    assert rows_of(committed_outputs(spark, state, FEED_COLUMNS).toPandas(), columns) == want
    sent = read_feed(spark, f"{state}/feed/batch=0", FEED_COLUMNS, multi_line=True).toPandas()
    assert rows_of(sent, FEED_COLUMNS) == sorted(row[1:] for row in want)
    kept = read_feed(spark, f"{state}/backup/batch=0", FEED_COLUMNS, multi_line=True).toPandas()
    landed = normalize_feed(feed.where(F.col("source_file").isin(files))).toPandas()
    assert rows_of(kept, FEED_COLUMNS) == rows_of(landed, FEED_COLUMNS)
    reported = {r.run_date for r in delivered_reports(spark, state).collect()}
    assert reported and reported <= {row.run_date for row in batch.runs.collect()}
    left = [path.name for path in Path(state).iterdir()]
    assert sorted(left) == ["backlog", "backup", "checkpoint", "commits", "feed", "output", "report"]
