"""The backlog as a base table and the changes of every run since.

Layout under a folder on shared storage::

    base-<run>          every row as it stood after that run
    parked/run=<run>    rows that the run parked, closed already if the same run closed them again
    closed/run=<run>    (vin, vehicle_type) of earlier rows that the run closed

A run writes only what it parked or closed; readers merge these changes into the base. After
``COMPACT_AFTER`` runs the merged rows become a new base, so a read never merges more than that. Nothing
is changed in place: a state names its base and its last run, and reads skip later folders, such as those
of a run that stopped before its commit. The next run writes them anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..operators.skew import join_hot_values
from ..schemas import STATE_COLUMN, feed_columns_of, text_schema

COMPACT_AFTER = 30

# Stands for a null vehicle type among the keys of a map.
_NO_TYPE = "\u0000"


@dataclass(frozen=True)
class BacklogLog:
    """Reads and extends the backlog under ``root``. A state is a small JSON value for a commit marker."""

    spark: SparkSession
    root: str
    compact_after: int = COMPACT_AFTER

    def begin(self, initial: DataFrame) -> dict:
        """Store ``initial`` as the first base; the state before any run."""
        state = {"base": 0, "run": 0, "columns": feed_columns_of(initial.columns)}
        initial.select(*state["columns"], STATE_COLUMN).write.mode("overwrite").parquet(self._base(0))
        return state

    def _base(self, run: int) -> str:
        return f"{self.root}/base-{run:08d}"

    def _changes(self, kind: str, schema: StructType, state: dict) -> DataFrame:
        """What the runs between the state's base and its last run wrote as ``kind``."""
        schema = StructType([*schema, StructField("run", IntegerType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{kind}")
        return rows.where((F.col("run") > state["base"]) & (F.col("run") <= state["run"]))

    def rows(self, state: dict) -> DataFrame:
        """Every backlog row as it stood after the state's last run: feed columns and ``processed``."""
        columns = state["columns"]
        stored = text_schema(columns).add(STATE_COLUMN, "boolean")
        base = self.spark.read.schema(stored).parquet(self._base(state["base"]))
        if state["run"] == state["base"]:
            return base
        kind = F.coalesce("vehicle_type", F.lit(_NO_TYPE))
        # Per vin, the last run that closed rows of each vehicle type. Rows parked by then are closed.
        closings = (
            self._changes("closed", text_schema(["vin", "vehicle_type"]), state)
            .groupBy("vin", kind.alias("kind")).agg(F.max("run").alias("last"))
            .groupBy("vin").agg(F.map_from_entries(F.collect_list(F.struct("kind", "last"))).alias("_closings"))
            # A table of the narrow closings takes far less memory than sorting the wide rows that meet them.
            .hint("shuffle_hash"))
        rows = base.withColumn("run", F.lit(state["base"])).unionByName(self._changes("parked", stored, state))
        closed = F.coalesce(F.try_element_at("_closings", kind) > F.col("run"), F.lit(False))
        return join_hot_values(rows, closings, "vin", "left").select(
            *columns, (F.col(STATE_COLUMN) | closed).alias(STATE_COLUMN))

    def add(self, state: dict, closed: DataFrame, parked: DataFrame | None = None) -> dict:
        """Write one run's changes: ``closed`` has the vin and vehicle type of the earlier rows that it closed,
        ``parked`` the rows it added, with their state. A feed column that is new stays null in older rows."""
        columns = state["columns"]
        if parked is not None:
            columns = [*columns, *(c for c in feed_columns_of(parked.columns) if c not in columns)]
        new = {"base": state["base"], "run": state["run"] + 1, "columns": columns}
        if parked is None:
            parked = self.spark.createDataFrame([], text_schema(columns).add(STATE_COLUMN, "boolean"))
        parked.write.mode("overwrite").parquet(f"{self.root}/parked/run={new['run']}")
        closed.select("vin", "vehicle_type").distinct().write.mode("overwrite").parquet(f"{self.root}/closed/run={new['run']}")
        if new["run"] - new["base"] >= self.compact_after:
            self.rows(new).write.mode("overwrite").parquet(self._base(new["run"]))
            new["base"] = new["run"]
        return new
