"""Past runs done anew after corrected feed files came in.

The runs are kept in generations. The first holds all runs; each correction adds one that starts at the
first corrected file and replaces every run from that date on, its output and its backlog. Nothing is
overwritten: earlier runs stay in the files they were written to, readers take each run from the newest
generation that covers it, and a generation counts only once its commit marker is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import feed_columns_of
from ..sources.feed_csv import file_date
from ..sources.tables import ReconcileInputs
from .daily import StateStore
from .reconcile import DEFAULT_LOOKBACK_DAYS, backlog_snapshot, read_run_outputs, reconcile_files, write_runs


@dataclass(frozen=True)
class RunArchive:
    """Outputs and backlogs of all runs under one folder on shared storage."""

    spark: SparkSession
    root: str

    def run_from(self, inputs: ReconcileInputs, first: date | None = None, days: int = DEFAULT_LOOKBACK_DAYS) -> None:
        """Run every feed file dated ``first`` or later (all files without it) as a new generation.

        ``inputs.feed`` holds the files as they are now valid. The backlog is the one that stood before
        ``first``; ``inputs.backlog`` serves only when no run came before.
        """
        store = StateStore(self.spark, self.root)
        feed, backlog = inputs.feed, inputs.backlog
        if first is not None:
            feed = feed.where(file_date(F.col("source_file")) >= F.lit(first))
            backlog = self.backlog_before(first, inputs.backlog)
        result = reconcile_files(feed, backlog, inputs.deliveries, inputs.resend_requests, days)
        run_id = f"generation-{len(store.commits()):06d}"
        write_runs(result, store.run_dir(run_id))
        store.commit(run_id, {"first": first.isoformat() if first else None, "root": store.run_dir(run_id)})

    def _generations(self) -> list[tuple[str, date | None, date | None]]:
        """(folder, first date, end date) of each generation that still gives runs, newest first."""
        valid, end = [], None
        for entry in reversed(StateStore(self.spark, self.root).commits()):
            first = date.fromisoformat(entry["first"]) if entry["first"] else None
            if end is None or first is None or first < end:
                valid.append((entry["root"], first, end))
                end = first
            if first is None:
                break
        return valid

    def outputs(self, columns) -> DataFrame:
        """The valid output rows of every run, run date first."""
        rows = None
        for folder, _, end in self._generations():
            part = read_run_outputs(self.spark, folder, columns)
            part = part if end is None else part.where(F.col("run_date") < F.lit(end))
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def backlog_before(self, day: date, initial: DataFrame) -> DataFrame:
        """The backlog after the last valid run dated before ``day``; ``initial`` if there is none."""
        for folder, first, _ in self._generations():
            if first is None or first < day:
                runs = self.spark.read.parquet(f"{folder}/runs").where(F.col("run_date") < F.lit(day))
                last = runs.agg(F.max("run_idx")).first()[0]
                history = self.spark.read.parquet(f"{folder}/backlog_history")
                return backlog_snapshot(history, -1 if last is None else last, feed_columns_of(history.columns))
        return initial
