"""Jobs around the surveys sent: gaps, corrections, contact frequency, mistyped vins and coming deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast
from ..operators.identity import identity_clusters
from ..plans import outreach
from ..plans.reconcile import ReconcileResult, reconcile_files, register_arrivals, requests_by_day
from ..session import new_work_dir
from ..sources.feed_csv import to_external_names, write_feed
from ..sources.tables import load_reconcile_inputs, read_table
from .reconcile import LOOKBACK_DAYS

FORECAST_DAY = date(2025, 6, 30)


def _runs(spark: SparkSession, tables_dir: str, close_served: bool = False) -> ReconcileResult:
    """All daily files, each run with the register and the requests of its day."""
    tables = load_reconcile_inputs(spark, tables_dir)
    return reconcile_files(tables.feed, tables.backlog, register_arrivals(read_table(spark, tables_dir, "delivery_arrivals")),
                           requests_by_day(tables.resend_requests), LOOKBACK_DAYS, close_served=close_served)


def missing_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private vehicles handed over whose buyer was never sent a survey, with the reason."""
    return outreach.missing_surveys(
        _runs(spark, tables_dir), read_table(spark, tables_dir, "survey_feed"), read_table(spark, tables_dir, "backlog"),
        register_arrivals(read_table(spark, tables_dir, "delivery_arrivals")), read_table(spark, tables_dir, "vehicles"))


def survey_contact_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each person or company was sent a survey, over all their codes and vehicles."""
    customers = read_table(spark, tables_dir, "customers")
    return outreach.contact_frequency(_runs(spark, tables_dir, close_served=True), read_table(spark, tables_dir, "vehicles"),
                                      customers, identity_clusters(customers))


def send_date_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent records whose delivery date the register has corrected since; writes one feed per run that has any."""
    corrections = outreach.date_corrections(_runs(spark, tables_dir))
    folder = new_work_dir(spark, "date-corrections")
    write_feed(to_external_names(corrections), folder, dedupe=False, partition_by="run_date")
    return corrections


def delivery_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each vehicle sold by mid-2025 has its delivery registered within 30 days."""
    return forecast.delivery_forecast(read_table(spark, tables_dir, "vehicles"),
                                      register_arrivals(read_table(spark, tables_dir, "delivery_arrivals")), FORECAST_DAY)
