"""Data-quality and monitoring jobs over the feed, the register and the masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import masters as M
from ..operators import quality as Q
from ..operators.feed import normalize_feed
from ..sources.tables import read_table
from ._sql import CONSENT_CHANGES, FEED_COLUMN_LIST, NORMALIZED_FEED

_COLS = FEED_COLUMN_LIST

FEED_DUPLICATE_ROWS_SQL = """
SELECT coalesce(vin, '') AS vin, sum(n - 1) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM survey_feed GROUP BY ALL) WHERE n > 1 GROUP BY 1"""

FEED_VIN_CONFLICTS_SQL = f"""
WITH f AS ({NORMALIZED_FEED}),
c AS (SELECT vin, sum(n) AS rows, count(*) AS distinct_rows
      FROM (SELECT {_COLS}, count(*) AS n FROM f WHERE vin <> '' GROUP BY ALL) GROUP BY vin HAVING count(*) > 1)
SELECT c.vin, c.rows, c.distinct_rows, (SELECT count(DISTINCT source_file) FROM f WHERE f.vin = c.vin) AS files FROM c"""

DELIVERY_REGISTER_CONFLICTS_SQL = """
SELECT vin, count(DISTINCT delivered_on) AS dates, min(delivered_on) AS first_date, max(delivered_on) AS last_date
FROM deliveries WHERE delivered_on IS NOT NULL GROUP BY vin HAVING count(DISTINCT delivered_on) > 1"""

FEED_VINS_WITHOUT_MASTER_SQL = f"""
SELECT vin, count(*) AS feed_rows FROM ({NORMALIZED_FEED})
WHERE vin <> '' AND vin NOT IN (SELECT vin FROM vehicles) GROUP BY vin"""

_PAIRS = """
SELECT v.model_code, d.delivered_on - CAST(v.sold_at AS DATE) AS lag
FROM vehicles v JOIN deliveries d ON v.vin = d.vin
WHERE v.sold_at IS NOT NULL AND d.delivered_on IS NOT NULL"""

DELIVERY_LAG_BY_MODEL_SQL = f"""
SELECT model_code, count(*) AS pairs, avg(lag) AS avg_lag, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM ({_PAIRS}) GROUP BY model_code"""

DAILY_MATCH_RATE_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE vin IN (SELECT vin FROM deliveries)) AS delivered_rows,
       count(*) FILTER (WHERE vin IN (SELECT vin FROM deliveries)) / count(*) AS match_rate
FROM ({NORMALIZED_FEED}) GROUP BY source_file"""

DEALER_CONSENT_SUMMARY_SQL = f"""
SELECT selling_dealer, count(*) AS rows, count(*) FILTER (WHERE survey_consent = 'N') AS survey_refusals,
       count(*) FILTER (WHERE {CONSENT_CHANGES}) AS overridden
FROM ({NORMALIZED_FEED}) GROUP BY selling_dealer"""

CUSTOMER_CONTACT_QUALITY_SQL = """
SELECT city_code, count(*) AS customers,
       count(*) FILTER (WHERE email IS NOT NULL AND ltrim(email, ' ') <> '') AS with_email,
       count(*) FILTER (WHERE length(substr(regexp_replace(mobile, '[^0-9]', '', 'g'), 1, 10)) = 10) AS with_mobile
FROM customers GROUP BY city_code"""

CORPORATE_SALES_ORPHANS_SQL = """
WITH j AS (
  SELECT s.vin, s.contact_id, s.end_customer_code,
         s.contact_id IS NOT NULL AND s.contact_id NOT IN (SELECT contact_id FROM corporate_contacts) AS nc,
         s.end_customer_code IS NOT NULL AND s.end_customer_code NOT IN (SELECT customer_code FROM customers) AS ne
  FROM corporate_sales s)
SELECT vin, contact_id, end_customer_code,
       CASE WHEN nc AND ne THEN 'both' WHEN nc THEN 'contact' ELSE 'end_customer' END AS missing
FROM j WHERE nc OR ne"""

CUSTOMER_DUPLICATE_CODES_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM customers GROUP BY ALL)
SELECT customer_code, sum(n) AS rows, count(*) AS distinct_rows, count(DISTINCT email) AS emails
FROM r GROUP BY customer_code HAVING sum(n) > 1"""

LATE_FEED_ROWS_SQL = f"""
WITH f AS (
  SELECT source_file, vin, valid_from,
         CAST(strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS file_day,
         CASE WHEN regexp_full_match(valid_from, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(valid_from, '%d/%m/%Y') AS DATE) END AS valid_day
  FROM ({NORMALIZED_FEED}))
SELECT source_file, vin, valid_from, CAST(file_day - valid_day AS INTEGER) AS days_late
FROM f WHERE file_day - valid_day > 30"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_feed(read_table(spark, tables_dir, "survey_feed"))


def feed_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated feed rows, counted per (normalised) vin."""
    raw = read_table(spark, tables_dir, "survey_feed")
    return Q.repeated_rows_per_key(raw, F.coalesce(F.col("vin"), F.lit("")))


def feed_vin_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vins sent with differing content, across or within files."""
    return Q.key_conflicts(_feed(spark, tables_dir))


def delivery_register_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vins registered as delivered on more than one date."""
    return Q.register_conflicts(read_table(spark, tables_dir, "deliveries"))


def feed_vins_without_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed vins unknown to the vehicle master: they reach the feed but never the report."""
    return Q.keys_without_master(_feed(spark, tables_dir), read_table(spark, tables_dir, "vehicles"))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sale_delivery_pairs(read_table(spark, tables_dir, "vehicles"), read_table(spark, tables_dir, "deliveries"))


def delivery_lag_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from sale to registered delivery per model code: count, mean, min and max."""
    return Q.lag_by_model(_pairs(spark, tables_dir))


def approx_delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the sale-to-delivery days per model code."""
    return Q.lag_quantiles(_pairs(spark, tables_dir))


def daily_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each daily feed file already confirmed delivered."""
    return Q.match_rate_per_file(_feed(spark, tables_dir), read_table(spark, tables_dir, "deliveries"))


def dealer_consent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey refusals and consent overrides per selling dealer."""
    return Q.consent_per_dealer(_feed(spark, tables_dir))


def approx_distinct_vins_per_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct vehicles per selling dealer."""
    return Q.distinct_keys_per_dealer(_feed(spark, tables_dir))


def customer_contact_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How reachable customers are, per city."""
    return Q.contact_quality_per_city(read_table(spark, tables_dir, "customers"))


def corporate_sales_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corporate sales pointing to a contact or end customer that does not exist."""
    return M.orphan_corporate_sales(read_table(spark, tables_dir, "corporate_sales"),
                                    read_table(spark, tables_dir, "corporate_contacts"),
                                    read_table(spark, tables_dir, "customers"))


def customer_duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer codes recorded more than once, with how their records differ."""
    return Q.duplicate_codes(read_table(spark, tables_dir, "customers"))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that arrive more than 30 days after the sale they describe."""
    return Q.late_rows(_feed(spark, tables_dir))
