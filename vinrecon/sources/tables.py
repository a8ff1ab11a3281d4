"""Readers for the relational inputs: Parquet folders, catalog tables and JDBC sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .fs import exists


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, stored as ``<tables_dir>/<name>.parquet``.

    Nothing is read here: Catalyst prunes columns and pushes filters into the scan of whatever
    the caller selects later.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog (Hive metastore, Unity, Glue, ...)."""
    return spark.table(name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table of a relational database, read in parallel slices of ``partition_column`` when given.

    Spark pushes filters and column pruning into the generated SELECT, so a later semi join or
    ``where`` does not pull the whole table over the wire unless it must.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     mode: str = "append", batch_size: int = 10_000) -> None:
    """Append (or overwrite) rows of a database table in parallel batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


@dataclass(frozen=True)
class ReconcileInputs:
    """The four inputs of a reconciliation run."""

    feed: DataFrame
    backlog: DataFrame
    deliveries: DataFrame
    resend_requests: DataFrame


@dataclass(frozen=True)
class MasterTables:
    """Customer and vehicle master data behind the customer profile and the audit report."""

    vehicles: DataFrame
    customers: DataFrame
    corporate_sales: DataFrame
    corporate_contacts: DataFrame
    vehicle_models: DataFrame
    cities: DataFrame
    fleet_policies: DataFrame
    excluded_vins: DataFrame
    showrooms: DataFrame | None = None
    departments: DataFrame | None = None


def load_reconcile_inputs(spark: SparkSession, tables_dir: str) -> ReconcileInputs:
    return ReconcileInputs(
        feed=read_table(spark, tables_dir, "survey_feed"),
        backlog=read_table(spark, tables_dir, "backlog"),
        deliveries=read_table(spark, tables_dir, "deliveries"),
        resend_requests=read_table(spark, tables_dir, "resend_requests"),
    )


def load_master_tables(spark: SparkSession, tables_dir: str) -> MasterTables:
    """The master tables of a folder; showrooms and departments may be missing there."""
    optional = {name: read_table(spark, tables_dir, name) for name in ("showrooms", "departments")
                if exists(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")}
    return MasterTables(
        vehicles=read_table(spark, tables_dir, "vehicles"),
        customers=read_table(spark, tables_dir, "customers"),
        corporate_sales=read_table(spark, tables_dir, "corporate_sales"),
        corporate_contacts=read_table(spark, tables_dir, "corporate_contacts"),
        vehicle_models=read_table(spark, tables_dir, "vehicle_models"),
        cities=read_table(spark, tables_dir, "cities"),
        fleet_policies=read_table(spark, tables_dir, "fleet_policies"),
        excluded_vins=read_table(spark, tables_dir, "excluded_vins"),
        **optional,
    )
