"""The daily run with durable state: outputs first, backlog snapshot next, commit marker last.

Layout under a state folder on shared storage::

    runs/<run_id>/output        corrected feed rows (Parquet, the committed copy)
    runs/<run_id>/feed          the same rows as a ';' CSV folder, its header in the delivered names
    runs/<run_id>/backup_<ddMMyyyy.HHmmss>   normalised input feed, gzipped, repeats kept (none when empty)
    runs/<run_id>/statuses      (vin, status) for the audit report
    runs/<run_id>/changed_vins  vins whose survey consent the run changed
    runs/<run_id>/report        audit report, when master tables are given
    runs/<run_id>/rows-<key>    the reconciled rows behind these, until the run is committed
    runs/<run_id>/progress.json the key of the run's inputs, and its outputs once all are written
    backlog/                    the backlog as a base and the rows that each run parked or closed
    commits/<seq>.<run_id>.json commit marker, written last (the sequence number orders commits)

A run id that has a commit marker is never applied again: a rerun returns the committed outputs.
A run stopped at any point before its marker is started again from the last committed backlog and goes on
after its last finished step: reconciled rows and outputs that are complete stay, partial ones are
overwritten. That holds only for the same inputs, which are compared by their content; with others the run
begins anew. No feed row is parked twice, because the backlog it starts from only changes when a marker is
written.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field, fields
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import normalize_feed
from ..operators.sets import append
from ..schemas import STATE_COLUMN, feed_columns_of
from ..sources import fs
from ..sources.feed_csv import to_external_names, write_backup, write_feed, write_report
from ..sources.tables import MasterTables, ReconcileInputs
from .backlog_log import BacklogLog
from .reconcile import DEFAULT_LOOKBACK_DAYS, reconcile_run


@dataclass
class StateStore:
    """Run outputs, the backlog and commit markers under one folder."""

    spark: SparkSession
    root: str

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    @property
    def backlog(self) -> BacklogLog:
        return BacklogLog(self.spark, f"{self.root}/backlog")

    def _commit_dir(self) -> str:
        return f"{self.root}/commits"

    def _marker_names(self) -> list[str]:
        """Marker names ``<seq>.<run_id>.json``, in commit order (the sequence is zero-padded)."""
        return [n for n in fs.list_names(self.spark, self._commit_dir()) if n.endswith(".json")]

    def _read(self, name: str) -> dict | None:
        """The entry of a marker; None for one that a crash left unfinished, which commits nothing."""
        try:
            return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{name}"))
        except json.JSONDecodeError:
            return None

    def commits(self) -> list[dict]:
        """Every commit entry, oldest first (reads each marker; for audits, not per run)."""
        return [entry for n in self._marker_names() if (entry := self._read(n))]

    def committed(self, run_id: str) -> dict | None:
        names = [n for n in self._marker_names() if n.partition(".")[2] == f"{run_id}.json"]
        return next((entry for n in reversed(names) if (entry := self._read(n))), None)

    def latest(self) -> dict | None:
        """The newest commit entry: one listing and one small read, however many runs exist."""
        return next((entry for n in reversed(self._marker_names()) if (entry := self._read(n))), None)

    def latest_backlog(self) -> dict | None:
        """The state of the backlog after the newest commit."""
        entry = self.latest()
        return entry["backlog"] if entry else None

    def commit(self, run_id: str, info: dict) -> dict:
        names = self._marker_names()
        seq = int(names[-1].partition(".")[0]) + 1 if names else 1
        entry = {"run_id": run_id, "seq": seq, **info}
        fs.write_whole(self.spark, f"{self._commit_dir()}/{seq:012d}.{run_id}.json", json.dumps(entry, sort_keys=True))
        return entry


@dataclass
class DailyRun:
    """Paths of a committed run, with readers for its outputs."""

    spark: SparkSession
    entry: dict
    store: StateStore
    replayed: bool = False
    paths: dict = field(default_factory=dict)

    def __post_init__(self):
        self.paths = dict(self.entry["paths"])

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["output"])

    def next_backlog(self) -> DataFrame:
        return self.store.backlog.rows(self.entry["backlog"])

    def statuses(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["statuses"])

    def changed_vins(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["changed_vins"])

    def report(self) -> DataFrame | None:
        path = self.paths.get("report")
        return self.spark.read.parquet(path) if path else None


def run_daily(
    spark: SparkSession,
    inputs: ReconcileInputs,
    state_root: str,
    run_id: str,
    as_of: date,
    days: int = DEFAULT_LOOKBACK_DAYS,
    masters: MasterTables | None = None,
    run_ts: datetime | None = None,
    stop_after: str | None = None,
) -> DailyRun:
    """Reconcile the day's feed, write every output, then the backlog, then the commit marker.

    The run starts from the pending rows of the latest committed backlog; ``inputs.backlog`` begins it
    before the first commit. The reconciled rows are deleted at the end by the call that wrote them.
    ``stop_after`` names a step after which to stop without committing ("outputs" or "backlog"); it exists to
    exercise restarts.
    """
    store = StateStore(spark, state_root)
    done = store.committed(run_id)
    if done is not None:
        return DailyRun(spark, done, store, replayed=True)

    tables = [inputs.feed, inputs.deliveries, inputs.resend_requests]
    state = store.latest_backlog()  # what it names never changes
    if state is None:
        state = store.backlog.begin(inputs.backlog)
        tables.append(inputs.backlog)
    waiting = store.backlog.rows(state).where(~F.col(STATE_COLUMN))
    stamp = run_ts or datetime.combine(as_of, time())
    if masters is not None:
        tables += [table for f in fields(masters) if (table := getattr(masters, f.name)) is not None]
    key = _content_key(tables, state, as_of, days, stamp, masters is not None)

    run_dir = store.run_dir(run_id)
    rows_path = f"{run_dir}/rows-{key}"
    kept = fs.exists(spark, rows_path)
    result = reconcile_run(inputs.feed, waiting, inputs.deliveries, inputs.resend_requests, as_of, days, rows_path)
    paths = _finished_outputs(spark, run_dir, key)
    if paths is None:
        _note_progress(spark, run_dir, key, None)  # from here on, earlier outputs are no longer whole
        paths = _write_outputs(spark, run_dir, inputs, result, masters, stamp)
        _note_progress(spark, run_dir, key, paths)
    if stop_after == "outputs":
        return DailyRun(spark, {"run_id": run_id, "seq": None, "backlog": None, "paths": paths}, store)

    state = store.backlog.add(state, result.closed_keys(), result.parked_rows())
    if stop_after == "backlog":
        return DailyRun(spark, {"run_id": run_id, "seq": None, "backlog": state, "paths": paths}, store)

    entry = store.commit(run_id, {"backlog": state, "paths": paths, "as_of": as_of.isoformat()})
    if not kept:
        fs.delete(spark, rows_path)
    return DailyRun(spark, entry, store)


def _content_key(tables: list[DataFrame], *settings) -> str:
    """A short key that changes with any row or column of ``tables`` and with the settings, but not with the order
    of rows."""
    contents = [table.agg(F.lit(number).alias("table"), F.count("*").alias("rows"),
                          F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)")).alias("hashes"))
                for number, table in enumerate(tables)]
    parts = [repr(settings), *(table.schema.json() for table in tables), *sorted(map(str, append(*contents).collect()))]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def _note_progress(spark: SparkSession, run_dir: str, key: str, paths: dict | None) -> None:
    fs.write_text(spark, f"{run_dir}/progress.json", json.dumps({"key": key, "paths": paths}, sort_keys=True))


def _finished_outputs(spark: SparkSession, run_dir: str, key: str) -> dict | None:
    """The paths of the run's outputs if a stopped run has written all of them from the same inputs."""
    if not fs.exists(spark, f"{run_dir}/progress.json"):
        return None
    try:
        progress = json.loads(fs.read_text(spark, f"{run_dir}/progress.json"))
    except json.JSONDecodeError:  # stopped while noting it
        return None
    return progress["paths"] if progress["key"] == key else None


def _write_outputs(spark, run_dir, inputs, result, masters, stamp) -> dict[str, str]:
    """Write everything a run delivers; returns the path of each."""
    paths = {
        "output": f"{run_dir}/output",
        "feed": f"{run_dir}/feed",
        "statuses": f"{run_dir}/statuses",
        "changed_vins": f"{run_dir}/changed_vins",
    }

    normalised = normalize_feed(inputs.feed).select(*feed_columns_of(inputs.feed.columns))
    backup = write_backup(normalised, f"{run_dir}/backup_", stamp)
    if backup:
        paths["backup"] = backup

    result.run_output().write.mode("overwrite").parquet(paths["output"])
    write_feed(to_external_names(spark.read.parquet(paths["output"])), paths["feed"], dedupe=False)
    result.statuses().write.mode("overwrite").parquet(paths["statuses"])
    result.changed_vins(0).write.mode("overwrite").parquet(paths["changed_vins"])
    if masters is not None:
        from .report import audit_report

        # The report is on every vin the run touched; the status list stops at the first non-private ones.
        paths["report_statuses"] = f"{run_dir}/report_statuses"
        result.statuses(cap=None).write.mode("overwrite").parquet(paths["report_statuses"])
        report = audit_report(masters, inputs.deliveries, spark.read.parquet(paths["report_statuses"]),
                              spark.read.parquet(paths["changed_vins"]))
        paths["report"] = f"{run_dir}/report"
        write_report(report, paths["report"], fmt="parquet", key="Vin", key_name="Vin")
    return paths
