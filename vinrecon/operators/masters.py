"""Master-data operators: eligible sales and the lookups that build the customer and vehicle record.

Every join is an equi-join on its natural key. Small catalogue tables (models, cities, policies)
are broadcast by the optimizer from their size statistics; large sides shuffle on the key, and
adaptive execution splits hot keys such as a fleet lessor's customer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import best_email_fallback, best_email_stage1, dealer_out, gated_vin, is_blank, showroom_out
from ..functions.vehicle import ISO_DAY_FORMAT
from .skew import HOT_KEY_MIN_ROWS, join_hot_values, split_hot_join

# Dealer codes whose sales never reach the survey report, compared as exact text.
BLOCKED_DEALERS: tuple[str, ...] = tuple(
    """
    0 10 11 15 18 19 62 101 104 105 106 107 108 109 136 139 150 158 166 207 260 301 302 310 402 408 410
    501 502 601 801 1101 1201 1202 1401 1501 1601 1701 1801 2101 3101 4001 4002 5001 5003 7000 9102 9104
    9105 9106 9107 9109 9110 9201 9207 9208 9209 9304 9306 9308 9309 9404 23500 90100 100026 100038 100047
    100048 100049 100172 100179 100186 100187 100204 100209 100210 100217 100221 100252 100253 100255
    100256 100257 100269 100281 100323 100353 86200065 86200089 86200688 86200702 86200707 86200708 86200727
    """.split()
)


def eligible_sales(vehicles: DataFrame, blocked=BLOCKED_DEALERS) -> DataFrame:
    """Sold vehicles whose dealer code is present and not blocked."""
    return vehicles.where(
        F.col("sold_at").isNotNull() & F.col("dealer_code").isNotNull() & ~F.col("dealer_code").isin(list(blocked))
    )


def with_showroom(vehicles: DataFrame, showrooms: DataFrame) -> DataFrame:
    """Attach each vehicle's showroom code and name as the report shows them (``bir_code``, ``showroom_name``).

    A handed-over vehicle without a code shows a single space; one not handed over has no showroom name.
    """
    known = showrooms.select("showroom_id", F.col("bir_code").alias("_code"), F.col("showroom_name").alias("_name"))
    return vehicles.join(known, "showroom_id", "left").withColumns({
        "bir_code": dealer_out("_code", "handover_at"),
        "showroom_name": showroom_out("_name", "handover_at"),
    }).drop("_code", "_name")


def with_buyer(sales: DataFrame, customers: DataFrame, columns=None, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Attach the buyer by id number and id type; a sale without a buyer drops out.

    ``columns`` picks the customer columns to carry (all by default). A buyer with at least
    ``hot_key_min_rows`` sales (a fleet lessor) is joined without a shuffle.
    """
    cust = customers if columns is None else customers.select("customer_id", "id_type", *columns)
    return split_hot_join(sales, cust, ["customer_id", "id_type"], "inner", min_rows=hot_key_min_rows)


def contact_emails(corporate_sales: DataFrame, corporate_contacts: DataFrame) -> DataFrame:
    """(vin, contact_id, contact_email) per corporate sale and matching contact; null when none."""
    contacts = corporate_contacts.select("contact_id", F.col("email").alias("contact_email"))
    return corporate_sales.select("vin", "contact_id").join(contacts, "contact_id", "left").select(
        "vin", "contact_id", "contact_email"
    )


def end_customer_emails(corporate_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """(vin, end_customer_code, email) per corporate sale and customer row of its end customer."""
    ends = customers.select(F.col("customer_code").alias("end_customer_code"), "email")
    return corporate_sales.select("vin", "end_customer_code").join(ends, "end_customer_code", "inner").select(
        "vin", "end_customer_code", "email"
    )


def with_best_email(rows: DataFrame, contacts: DataFrame, ends: DataFrame, own: str = "email",
                    out: str = "best_email") -> DataFrame:
    """Add the contact e-mail of each row (vin and buyer e-mail ``own``) in one pass.

    Only rows that need a fallback join it: rows whose buyer e-mail is blank join the corporate
    contacts of their vin, and rows whose first-stage e-mail is still blank join the end-customer
    e-mails of their vin. The joins are keyed on the vin and a constant flag, so a row that needs
    nothing meets no partner and is never multiplied. The result for a row is the set of e-mails
    that trying every (contact, end customer) combination would give, without forming the pairs.
    """
    contact_side = contacts.select("vin", F.col("contact_email").alias("_contact")).distinct() \
        .withColumn("_needs_contact", F.lit(True))
    end_side = ends.select("vin", F.col("email").alias("_end")).distinct().withColumn("_needs_end", F.lit(True))
    staged = (
        rows.withColumn("_needs_contact", is_blank(own))
        .join(contact_side, ["vin", "_needs_contact"], "left")
        .withColumn("_stage1", best_email_stage1(F.col(own), F.col("_contact")))
        .withColumn("_needs_end", is_blank("_stage1"))
        .join(end_side, ["vin", "_needs_end"], "left")
    )
    best = F.when(F.col("_needs_end"), best_email_fallback(F.col("_end"))).otherwise(F.col("_stage1"))
    return staged.withColumn(out, best).drop("_needs_contact", "_contact", "_stage1", "_needs_end", "_end")


def best_emails(buyers: DataFrame, contacts: DataFrame, ends: DataFrame) -> DataFrame:
    """Distinct (vin, customer_code, best_email) for buyer rows (vin, customer_code, email)."""
    return with_best_email(buyers, contacts, ends).select("vin", "customer_code", "best_email").distinct()


def with_model(vehicles: DataFrame, models: DataFrame) -> DataFrame:
    """Attach the catalogue model name; a code listed twice gives two rows, an unknown code none."""
    return vehicles.join(models.select("model_code", "model_name"), "model_code", "inner")


def known_city_customers(customers: DataFrame, cities: DataFrame, departments: DataFrame | None = None) -> DataFrame:
    """Customers whose city is listed with a known department: a non-null one, and a listed one if ``departments`` are given."""
    known = cities.where(F.col("department_code").isNotNull())
    if departments is not None:
        known = known.join(departments, "department_code", "left_semi")
    known = known.select("city_code").distinct()
    return customers.join(known, "city_code", "left_semi")


def with_policy(vehicles: DataFrame, policies: DataFrame) -> DataFrame:
    """Attach the fleet policy text, null when the code is null or not listed."""
    return vehicles.join(policies.select("policy_code", "policy_text"), "policy_code", "left")


def exclude_keys(df: DataFrame, excluded: DataFrame, key: str = "vin") -> DataFrame:
    """Drop rows whose key is listed; repeated list entries change nothing."""
    return df.join(excluded.select(key).distinct(), key, "left_anti")


def register_dates(vehicles: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(gated_vin, register_date) per vehicle row and register row of its gated vin.

    The gated vin is the sanitised vin of a handed-over vehicle and a single space otherwise, so a
    vehicle not yet handed over finds no register row and gets ``''``.
    """
    gated = vehicles.select(gated_vin("vin", "handover_at").alias("gated_vin"))
    register = deliveries.select(F.col("vin").alias("gated_vin"), "delivered_on")
    return join_hot_values(gated, register, "gated_vin", "left", hot_values=(" ",)).select(
        "gated_vin", F.coalesce(F.date_format("delivered_on", ISO_DAY_FORMAT), F.lit("")).alias("register_date")
    )


def orphan_corporate_sales(corporate_sales: DataFrame, corporate_contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Corporate sales whose contact or end customer does not exist: missing 'contact', 'end_customer' or 'both'."""
    contacts = corporate_contacts.select("contact_id").distinct().withColumn("_contact", F.lit(True))
    codes = customers.select(F.col("customer_code").alias("end_customer_code")).distinct().withColumn("_end", F.lit(True))
    joined = corporate_sales.join(contacts, "contact_id", "left").join(codes, "end_customer_code", "left")
    no_contact = F.col("contact_id").isNotNull() & F.col("_contact").isNull()
    no_end = F.col("end_customer_code").isNotNull() & F.col("_end").isNull()
    missing = (F.when(no_contact & no_end, F.lit("both")).when(no_contact, F.lit("contact"))
               .when(no_end, F.lit("end_customer")))
    return joined.where(no_contact | no_end).select("vin", "contact_id", "end_customer_code", missing.alias("missing"))
