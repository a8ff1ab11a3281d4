"""Feed reconciliation over one run or a sequence of runs, as one declarative Spark plan.

A run takes the day's feed, the backlog of parked rows, the delivery register and the resend
requests, and produces the corrected feed to send:

1. normalise the feed; rows whose vin is in the register are *delivered*, the rest are parked in
   the backlog as pending (every vehicle type);
2. pending private ('VP') backlog rows whose vin has a delivery dated inside the look-back window
   ``[as_of - days, as_of]`` are *released*, and every backlog row of a released vin is closed;
3. pending private rows left whose vin has a resend request are *resent*, dates kept;
4. delivered and released rows take each register date of their vin (one row per register
   row); then the survey-consent override applies, public-service rows drop out and exact repeats
   collapse.

Runs over consecutive files carry the backlog from one to the next. A vin's history has a closed
form: its rows are parked only before the run that first knows it as registered, and if private rows
wait then, it is released exactly once, at the first run that knows a delivery of it inside the
window. So all runs
are computed together with joins on the vin and a small table of runs, instead of one job per
file, and the backlog is kept as one versioned table: each row records the run that parked it and
the run that closed it, and the snapshot after any run is a filter on those two columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import blank_null, override_condition
from ..operators.backlog import first_rows, non_private_delivered, pending
from ..operators.feed import (
    date_changes,
    drop_public,
    normalize_feed,
    override_consent,
    overwrite_dates,
    spread_dates,
)
from ..operators.sets import append, tagged_union
from ..operators.skew import DEFAULT_HOT_VINS, join_hot_values
from ..schemas import (
    ENTRIES_COLUMN,
    STATE_COLUMN,
    STATUS_DELIVERED,
    STATUS_RELEASED,
    STATUS_RESENT,
    STATUS_UNDELIVERED,
    feed_columns_of,
    text_schema,
)
from ..sources.feed_csv import file_date
from ..sources.staging import staged

DEFAULT_LOOKBACK_DAYS = 90
NON_PRIVATE_CAP = 500

# What closed a backlog row.
CLOSED_RELEASED = "released"
CLOSED_RESENT = "resent"
CLOSED_REPORTED = "reported"

# About how many rows a task sorts into the folders of the runs, and the most when that takes over 200 tasks:
# up to 200 partitions Spark writes a shuffle straight to files and holds no task's rows in memory.
ROWS_PER_WRITER = 200_000
MAX_ROWS_PER_WRITER = 1_500_000

# Above this many runs the run table is joined without a broadcast hint.
_BROADCAST_RUNS_LIMIT = 100_000


@dataclass(frozen=True)
class ReconcileResult:
    """Every result of a reconciliation, each defined over the same stored rows and computed when used.

    Frames that carry ``run_idx`` hold rows of every run; ``runs`` maps ``run_idx`` to ``run_date``.
    ``confirmed`` has the delivered and the released rows with their own dates. ``sendings`` has the rows of
    ``output`` before repeats collapse and resent rows are spread over their runs (see :func:`once_per_run`).
    """

    columns: tuple[str, ...]
    runs: DataFrame
    n_runs: int
    delivered: DataFrame
    undelivered: DataFrame
    released: DataFrame
    confirmed: DataFrame
    resent: DataFrame
    merged: DataFrame
    sendings: DataFrame
    output: DataFrame
    backlog_history: DataFrame
    deliveries: DataFrame

    def output_rows(self) -> DataFrame:
        """The corrected feed rows of every run with its run date."""
        return self.output.join(_small(self.runs, self.n_runs), "run_idx").select("run_date", *self.columns)

    def run_output(self, run_idx: int = 0) -> DataFrame:
        """The corrected feed of one run, in feed columns."""
        return self.output.where(F.col("run_idx") == run_idx).select(*self.columns)

    def next_backlog(self) -> DataFrame:
        """The backlog after the last run: every row kept, released vins closed, parked rows pending."""
        return backlog_snapshot(self.backlog_history, self.n_runs - 1, self.columns)

    def parked_rows(self) -> DataFrame:
        """The rows that the runs added to the backlog, as they stand after the last run."""
        return self.backlog_history.where(F.col("parked_idx").isNotNull()).select(
            *self.columns, F.col("closed_idx").isNotNull().alias(STATE_COLUMN))

    def closed_keys(self) -> DataFrame:
        """Vin and vehicle type of the rows that were pending before the first run and are closed after the
        last. All pending rows alike in both are closed together."""
        return self.backlog_history.where(F.col("parked_idx").isNull() & F.col("closed_idx").isNotNull()).select(
            "vin", "vehicle_type")

    def backlog_at(self, as_of: date) -> DataFrame:
        """The backlog after the last run dated ``as_of`` or earlier; as it began if there is none."""
        last = self.runs.where(F.col("run_date") <= F.lit(as_of)).agg(F.max("run_idx")).first()[0]
        return backlog_snapshot(self.backlog_history, -1 if last is None else last, self.columns)

    def dated_history(self) -> DataFrame:
        """The versioned backlog with run dates, ``parked_on`` and ``closed_on`` (null when not), and
        what closed each row (``closed_by``)."""
        runs = _small(self.runs, self.n_runs)
        parked = runs.select(F.col("run_idx").alias("parked_idx"), F.col("run_date").alias("parked_on"))
        closed = runs.select(F.col("run_idx").alias("closed_idx"), F.col("run_date").alias("closed_on"))
        return (self.backlog_history.join(parked, "parked_idx", "left").join(closed, "closed_idx", "left")
                .select(*self.columns, STATE_COLUMN, "parked_on", "closed_on", "closed_by"))

    def changed_vins(self, run_idx: int | None = None) -> DataFrame:
        """Distinct vins whose survey consent the override changed (of one run, or of all runs)."""
        rows = self._changed()
        if run_idx is not None:
            rows = rows.where(F.col("run_idx") == run_idx)
        return rows.select("vin").distinct()

    def _changed(self) -> DataFrame:
        """Sent rows whose survey consent the override changed. Register dates play no part in it."""
        return append(self.confirmed, self.resent).where(override_condition())

    def run_statuses(self) -> DataFrame:
        """Distinct (run_idx, vin, status) of every run, for runs that close what they report.

        Each non-private row counts for the run that reported and closed it, without a cap.
        """
        reported = self.backlog_history.where(F.col("closed_by") == CLOSED_REPORTED).select(
            F.col("closed_idx").alias("run_idx"), "vin")
        parts = [(STATUS_UNDELIVERED, self.undelivered), (STATUS_DELIVERED, self.delivered),
                 (STATUS_RELEASED, self.released), (STATUS_RESENT, self.resent), (STATUS_DELIVERED, reported)]
        return append(*[rows.select("run_idx", "vin", F.lit(status).alias("status")) for status, rows in parts]).distinct()

    def run_changes(self) -> DataFrame:
        """Distinct (run_idx, vin) whose survey consent a run changed."""
        return self._changed().select("run_idx", "vin").distinct()

    def value_changes(self) -> DataFrame:
        """Distinct (vin, column_name, old_value, new_value) of every value a run changed in the rows it
        sent. Meant for a single run: changes are not told apart by run."""
        dates = date_changes(drop_public(append(self.delivered, self.released)), self.deliveries)
        consent = self.changed_vins().select("vin", F.lit("survey_consent").alias("column_name"),
                                             F.lit("N").alias("old_value"), F.lit("Y").alias("new_value"))
        return append(dates, consent).distinct()

    def non_private_delivered(self, run_idx: int = 0) -> DataFrame:
        """(vin, rows) of the pending non-private rows of the backlog after a run whose vin is registered."""
        open_rows = self.backlog_history.where(
            (F.col("parked_idx").isNull() | (F.col("parked_idx") <= run_idx))
            & (F.col("closed_idx").isNull() | (F.col("closed_idx") > run_idx))
        )
        known = self.deliveries
        if "known_idx" in known.columns:
            known = known.where(F.col("known_idx") <= run_idx)
        return non_private_delivered(open_rows, known)

    def statuses(self, run_idx: int = 0, cap: int | None = NON_PRIVATE_CAP) -> DataFrame:
        """Distinct (vin, status) pairs of the vins a run touched, for the audit report.

        'No' undelivered, 'Si' delivered, 'Procesado' released, 'Reenvio' resent, and 'Si' for the
        first ``cap`` non-private delivered backlog rows in vin order. None takes all of them.
        """
        others = self.non_private_delivered(run_idx)
        if cap is not None:
            others = first_rows(others, cap)
        one = F.col("run_idx") == run_idx
        return tagged_union([
            (STATUS_UNDELIVERED, self.undelivered.where(one)),
            (STATUS_DELIVERED, self.delivered.where(one)),
            (STATUS_RELEASED, self.released.where(one)),
            (STATUS_RESENT, self.resent.where(one)),
            (STATUS_DELIVERED, others.select("vin")),
        ])

    def summary(self, feed_rows: DataFrame, run_idx: int = 0) -> DataFrame:
        """Row counts at each stage of one run, in a single row (repeated rows count each time)."""
        one = F.col("run_idx") == run_idx
        stages = {
            "feed_rows": feed_rows,
            "delivered_rows": self.delivered.where(one),
            "undelivered_rows": self.undelivered.where(one),
            "released_rows": self.released.where(one),
            "resent_rows": self.resent.where(one),
            "nonprivate_rows": self.non_private_delivered(run_idx),
            "consent_changed_rows": self.merged.where(one & override_condition()),
            "output_rows": self.output.where(one),
        }
        tagged = None
        for name, frame in stages.items():
            rows = F.col("rows") if name == "nonprivate_rows" else F.lit(1)
            part = frame.select(F.lit(name).alias("stage"), rows.cast("long").alias("count"))
            tagged = part if tagged is None else tagged.unionByName(part)
        counts = tagged.groupBy("stage").agg(F.sum("count").alias("count"))
        return counts.select(
            *[F.coalesce(F.sum(F.when(F.col("stage") == name, F.col("count"))), F.lit(0)).cast("bigint").alias(name)
              for name in stages]
        )


def backlog_snapshot(history: DataFrame, run_idx: int, columns) -> DataFrame:
    """The backlog as it stood after run ``run_idx``: a filter on the versioned backlog."""
    parked_by = F.col("parked_idx").isNull() | (F.col("parked_idx") <= run_idx)
    closed_by = F.coalesce(F.col("closed_idx") <= run_idx, F.lit(False))
    return history.where(parked_by).select(*columns, (F.col(STATE_COLUMN) | closed_by).alias(STATE_COLUMN))


def reconcile_runs(
    feed: DataFrame,
    runs: DataFrame,
    backlog: DataFrame,
    deliveries: DataFrame,
    resend_requests: DataFrame,
    days: int = DEFAULT_LOOKBACK_DAYS,
    n_runs: int | None = None,
    hot_vins=DEFAULT_HOT_VINS,
    close_served: bool = False,
    rows_path: str | None = None,
) -> ReconcileResult:
    """Reconcile feed rows tagged with ``run_idx`` against runs ``(run_idx, run_date)``.

    ``run_idx`` runs from 0 to n-1 in date order; ``run_date`` is each run's ``as_of``. The
    backlog holds the feed columns and ``processed``. Unknown feed columns pass through.

    Register and requests hold for every run, unless they carry ``known_idx``, the first run that
    knows each of their rows (see :func:`known_from`). Feed and backlog rows meet the facts of
    their vin in one join; rows with a ``hot_vins`` value (the blank vin by default) are salted
    there, and each takes its vin's register dates along. The joined rows are written to the shared folder
    once, and every result derives from them. With ``rows_path`` they are kept there, and read if a call with
    the same inputs has finished writing them.

    With ``close_served`` a run also closes each row it resends and each pending non-private row
    whose vin is registered, so neither recurs on later runs. Only the row itself is closed.
    """
    if n_runs is None:
        n_runs = runs.count()
    columns = tuple(feed_columns_of(feed.columns))
    runs = runs.select(F.col("run_idx").cast("int"), F.col("run_date").cast("date"))
    arriving = "known_idx" in deliveries.columns
    register, requests = _known_at_start(deliveries), _known_at_start(resend_requests)

    # Only the vin is normalised ahead of the join, which keeps the salting expression small to plan.
    arrived = feed.withColumn("vin", blank_null("vin")).select(
        *columns, F.lit(False).alias(STATE_COLUMN), F.col("run_idx").cast("int"))
    # A feed column the backlog has never stored (a column added to the feed) starts out null there.
    stored = set(backlog.columns)
    state = backlog.select(
        *[F.col(c) if c in stored else F.lit(None).cast("string").alias(c) for c in columns],
        F.col(STATE_COLUMN), F.lit(None).cast("int").alias("run_idx"))

    # The first run that can release on a register row: the first whose window holds its date, once
    # the row is known. Distinct dates only, so this table is bounded by the calendar.
    first_run = (
        register.where(F.col("delivered_on").isNotNull()).select("delivered_on", "known_idx").distinct()
        .select("*", F.explode(F.sequence("delivered_on", F.date_add("delivered_on", days))).alias("run_date"))
        .join(_small(runs, n_runs), "run_date").where(F.col("run_idx") >= F.col("known_idx"))
        .groupBy("delivered_on", "known_idx").agg(F.min("run_idx").alias("release_idx"))
    )
    registered = register.join(first_run, ["delivered_on", "known_idx"], "left").select(
        "vin", "known_idx", "release_idx", F.struct("delivered_on", "known_idx").alias("entry"))

    # A vin is released only if private rows of it wait. Feed rows wait only if their vin gets
    # registered after their run, so with a register known from the start the old backlog decides.
    waiting = (append(state, arrived) if arriving else state).where(pending(private=True)).select(
        "vin", F.coalesce("run_idx", F.lit(-1)).alias("waits_from"))
    asked = requests.select("vin", F.col("known_idx").alias("resend_idx"))
    released = F.col("waits_from") < F.col("known_idx")
    if close_served:  # rows resent before the release are closed by then, and with them every private row
        released = released & F.coalesce(F.col("resend_idx") >= F.col("release_idx"), F.lit(True))
    # All facts of a vin meet in one aggregate, so a task holds each of its vins once.
    facts = ("known_idx", "release_idx", "waits_from", "resend_idx")
    vins = (append(registered, waiting, asked).groupBy("vin")
            .agg(*[F.min(c).alias(c) for c in facts], F.collect_set("entry").alias(ENTRIES_COLUMN))
            .where(F.col("known_idx").isNotNull() | F.col("resend_idx").isNotNull())
            .select("vin", "known_idx", "resend_idx", F.when(released, F.col("release_idx")).alias("release_idx"), ENTRIES_COLUMN)
            # A table of the narrow facts takes far less memory than sorting the wide rows that meet them.
            .hint("shuffle_hash"))

    rows = staged(append(join_hot_values(state, vins, "vin", "left", hot_vins),
                         normalize_feed(join_hot_values(arrived, vins, "vin", "left", hot_vins))), "reconcile-rows", rows_path)

    is_delivered = F.coalesce(F.col("known_idx") <= F.col("run_idx"), F.lit(False))
    delivered = rows.where(is_delivered).select("run_idx", *columns)
    held = rows.where(~is_delivered)
    undelivered = held.where(F.col("run_idx").isNotNull()).select("run_idx", *columns)
    released = held.where(pending(private=True) & F.col("release_idx").isNotNull()).select(
        F.col("release_idx").alias("run_idx"), *columns)

    # A requested row goes out on every run from the one that has both the row and the request,
    # until its vin's release or, with close_served, once.
    first_idx = F.greatest(F.coalesce("run_idx", F.lit(0)), "resend_idx")
    last_idx = F.coalesce("release_idx", F.lit(n_runs)) - 1
    spans = (
        held.where(pending(private=True) & F.col("resend_idx").isNotNull() & (first_idx <= last_idx))
        .select(*columns, first_idx.alias("first_idx"), (first_idx if close_served else last_idx).alias("last_idx"))
    )
    resent = _each_run(spans, columns)

    known = F.col("known_idx") <= F.col("run_idx") if arriving else None
    # One pass over the stored rows; uniting ``delivered`` and ``released`` here, two views of one
    # source, makes Spark's planning time explode.
    entered = rows.where(is_delivered | (pending(private=True) & F.col("release_idx").isNotNull())).select(
        F.when(is_delivered, F.col("run_idx")).otherwise(F.col("release_idx")).alias("run_idx"), *columns, ENTRIES_COLUMN)
    confirmed = entered.drop(ENTRIES_COLUMN)
    entries = F.filter(ENTRIES_COLUMN, lambda e: e["known_idx"] <= F.col("run_idx")) if arriving else F.col(ENTRIES_COLUMN)
    dated = spread_dates(entered.withColumn(ENTRIES_COLUMN, entries["delivered_on"]), ENTRIES_COLUMN)
    if close_served or n_runs == 1:  # each resent row goes out on one run
        sendings = drop_public(override_consent(append(dated, spans.select(F.col("first_idx").alias("run_idx"), *columns))))
        output = sendings.dropDuplicates(["run_idx", *columns])
    else:
        sendings = drop_public(override_consent(append(dated, spans)))
        output = once_per_run(sendings, columns)

    # When each row would be served, were it not released by then: resent, or reported as delivered.
    # A row is parked before its vin is known, so known_idx is the first run that can report it.
    served_idx = F.lit(None).cast("int")
    if close_served:
        served_idx = F.when(pending(private=True) & F.col("resend_idx").isNotNull(), first_idx).when(
            pending(private=False), F.col("known_idx"))
        served_idx = F.when(served_idx < n_runs, served_idx)
    is_released = F.coalesce(F.col("release_idx") <= served_idx, F.col("release_idx").isNotNull())
    closed_by = (F.when(is_released, F.lit(CLOSED_RELEASED))
                 .when(served_idx.isNotNull(), F.when(pending(private=True), F.lit(CLOSED_RESENT))
                       .otherwise(F.lit(CLOSED_REPORTED))))
    history = held.select(
        *columns,
        F.col(STATE_COLUMN),
        F.col("run_idx").alias("parked_idx"),
        F.when(~F.col(STATE_COLUMN), F.least("release_idx", served_idx)).alias("closed_idx"),
        F.when(~F.col(STATE_COLUMN), closed_by).alias("closed_by"),
    )

    return ReconcileResult(
        columns=columns,
        runs=runs,
        n_runs=n_runs,
        delivered=delivered,
        undelivered=undelivered,
        released=released,
        confirmed=confirmed,
        resent=resent,
        merged=append(overwrite_dates(confirmed, deliveries, known=known), resent),
        sendings=sendings,
        output=output,
        backlog_history=history,
        deliveries=deliveries,
    )


def _known_at_start(rows: DataFrame) -> DataFrame:
    """``rows`` with ``known_idx``; without one, they are known from the first run on."""
    return rows if "known_idx" in rows.columns else rows.withColumn("known_idx", F.lit(0))


def _each_run(spans: DataFrame, columns) -> DataFrame:
    """One row per run from ``first_idx`` to ``last_idx``."""
    return spans.select(F.explode(F.sequence("first_idx", "last_idx")).alias("run_idx"), *columns)


def once_per_run(sendings: DataFrame, keys) -> DataFrame:
    """Distinct (run_idx, keys) of rows that go out on ``run_idx`` or on every run from ``first_idx`` to ``last_idx``.

    A resent row can go out on hundreds of runs, so equal rows are brought together before they are spread:
    no shuffle or hash table holds a row once per run. Equal keys have to share their ``last_idx``, as all
    resent rows of a vin do.
    """
    runs = [F.collect_set("run_idx").alias("_runs")]
    if "first_idx" in sendings.columns:
        runs += [F.min("first_idx").alias("_first"), F.max("last_idx").alias("_last")]
    grouped = sendings.groupBy(*keys).agg(*runs)
    every = F.col("_runs")
    if "first_idx" in sendings.columns:
        every = F.when(F.col("_first").isNull(), every).otherwise(F.array_union(every, F.sequence("_first", "_last")))
    return grouped.select(F.explode(every).alias("run_idx"), *keys)


def known_from(rows: DataFrame, day: str, runs: DataFrame) -> DataFrame:
    """``rows`` with ``known_idx``, the first run dated on ``day`` or later; rows after all runs drop out.

    Each run answers for the days since the one before it: a table bounded by the calendar.
    """
    before = F.lag("run_date").over(Window.orderBy("run_idx"))
    since = F.coalesce(F.date_add(before, 1), F.col("run_date"))
    calendar = runs.select(F.col("run_idx").alias("known_idx"), "run_date", since.alias("since")).where(
        F.col("since") <= F.col("run_date")).select("known_idx", F.explode(F.sequence("since", "run_date")).alias(day))
    start = runs.agg(F.min("run_date")).first()[0]
    return rows.withColumn(day, F.greatest(day, F.lit(start).cast("date"))).join(F.broadcast(calendar), day).drop(day)


def register_arrivals(arrivals: DataFrame) -> DataFrame:
    """Register entries as they arrived in daily files, with the date in the file's name as ``arrived_on``."""
    return arrivals.select("vin", "delivered_on", file_date(F.col("source_file")).alias("arrived_on"))


def requests_by_day(resend_requests: DataFrame) -> DataFrame:
    """Resend requests with the day from which they are known, ``requested_on``."""
    return resend_requests.select("vin", F.to_date("requested_at").alias("requested_on"))


def reconcile_run(
    feed: DataFrame,
    backlog: DataFrame,
    deliveries: DataFrame,
    resend_requests: DataFrame,
    as_of: date,
    days: int = DEFAULT_LOOKBACK_DAYS,
    rows_path: str | None = None,
) -> ReconcileResult:
    """One run over the whole feed with the given ``as_of``. An empty feed gives a backlog-only run."""
    spark = feed.sparkSession
    runs = spark.createDataFrame([(0, as_of)], "run_idx int, run_date date")
    # Run 0 is written as hash(vin) * 0, not as a literal: a literal run number is propagated by the
    # optimizer into the salted joins, which Spark 4.1 then fails to plan under some filters.
    tagged = feed.withColumn("run_idx", F.hash(F.col("vin")) * 0)
    return reconcile_runs(tagged, runs, backlog, deliveries, resend_requests, days, n_runs=1, rows_path=rows_path)


def runs_from_files(feed: DataFrame) -> DataFrame:
    """One run per distinct feed file, in order of the date in its name: ``(source_file, run_idx, run_date)``.

    The window orders the distinct file names only, a table bounded by the number of files.
    """
    from pyspark.sql import Window

    files = feed.select("source_file").distinct().withColumn("run_date", file_date(F.col("source_file")))
    order = Window.orderBy("run_date", "source_file")
    return files.withColumn("run_idx", (F.row_number().over(order) - 1).cast("int"))


def reconcile_files(
    feed: DataFrame,
    backlog: DataFrame,
    deliveries: DataFrame,
    resend_requests: DataFrame,
    days: int = DEFAULT_LOOKBACK_DAYS,
    runs: DataFrame | None = None,
    close_served: bool = False,
) -> ReconcileResult:
    """Reconcile each feed file as its own run, in date order, carrying the backlog between runs.

    ``as_of`` of a run is the date in its file name. The run table is stored once (one row per
    file) so that every later join sees the same numbering.

    Register rows with ``arrived_on`` and requests with ``requested_on`` count only for runs of that
    date or later: each run then sees both tables as they stood on its day.
    """
    runs = staged(runs_from_files(feed) if runs is None else runs, "runs")
    n_runs = runs.count()
    if "arrived_on" in deliveries.columns:
        deliveries = (known_from(deliveries, "arrived_on", runs)
                      .groupBy("vin", "delivered_on").agg(F.min("known_idx").alias("known_idx")))
    if "requested_on" in resend_requests.columns:
        resend_requests = known_from(resend_requests, "requested_on", runs)
    tagged = feed.join(_small(runs.select("source_file", "run_idx"), n_runs), "source_file")
    return reconcile_runs(tagged.drop("source_file"), runs.select("run_idx", "run_date"), backlog, deliveries,
                          resend_requests, days, n_runs=n_runs, close_served=close_served)


def survey_send_history(feed: DataFrame, result: ReconcileResult) -> DataFrame:
    """First arrival, first and last sending, number of sending runs and days waited, per vin.

    Arrivals and sendings are reduced to one row per vin before they meet.
    """
    received = feed.select(blank_null("vin").alias("vin"), file_date(F.col("source_file")).alias("received_on")).groupBy(
        "vin").agg(F.min("received_on").alias("first_received"))
    sent = once_per_run(result.sendings, ["vin"]).join(_small(result.runs, result.n_runs), "run_idx").groupBy("vin").agg(
        F.min("run_date").alias("first_sent"), F.max("run_date").alias("last_sent"), F.count("run_date").alias("runs_sent"))
    return (
        append(received, sent).groupBy("vin").agg(
            F.min("first_received").alias("first_received"), F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"), F.coalesce(F.sum("runs_sent"), F.lit(0)).alias("runs_sent"))
        .withColumn("days_waited", F.date_diff("first_sent", "first_received"))
    )


def _small(runs: DataFrame, n_runs: int) -> DataFrame:
    """The run table with a broadcast hint, given its row count is within bounds."""
    return F.broadcast(runs) if n_runs <= _BROADCAST_RUNS_LIMIT else runs


def write_runs(result: ReconcileResult, root: str, history: bool = True) -> dict[str, str]:
    """Write every run's output (one folder per run date), the run table and, unless ``history``
    is false, the versioned backlog."""
    paths = {"output": f"{root}/output", "runs": f"{root}/runs"}
    result.runs.write.mode("overwrite").parquet(paths["runs"])
    write_output(result, paths["output"])
    if history:
        paths["backlog"] = f"{root}/backlog_history"
        result.backlog_history.write.mode("overwrite").parquet(paths["backlog"])
    return paths


def write_output(result: ReconcileResult, path: str) -> None:
    """Write every run's output, one folder per run date.

    A task sorts its rows by folder. Ranges of run dates with ``ROWS_PER_WRITER`` to ``MAX_ROWS_PER_WRITER`` rows
    keep that small however many there are: small runs share a task, and a large one is split by a hash of the row.
    """
    sent = result.sendings
    times = F.col("last_idx") - F.col("first_idx") + 1 if "first_idx" in sent.columns else F.lit(None)
    n_rows = sent.agg(F.sum(F.coalesce(times, F.lit(1)))).first()[0] or 0
    n_tasks = max(min(n_rows // ROWS_PER_WRITER, 199), n_rows // MAX_ROWS_PER_WRITER) + 1
    (result.output_rows().repartitionByRange(n_tasks, "run_date", F.xxhash64(*result.columns))
     .write.mode("overwrite").partitionBy("run_date").parquet(path))


def read_output(spark, path: str, columns) -> DataFrame:
    """What ``write_output`` wrote, run date first."""
    schema = text_schema(columns).add("run_date", "date")  # fixed, as runs without rows write no file
    return spark.read.schema(schema).parquet(path).select("run_date", *columns)


def read_run_outputs(spark, root: str, columns) -> DataFrame:
    """The outputs of all runs that ``write_runs`` wrote."""
    return read_output(spark, f"{root}/output", columns)
