"""The cleansed customer and vehicle record (33 columns) behind the survey and its audit report.

One star join around the eligible sales: buyer, model, city, fleet policy and optional showroom,
plus the best contact e-mail per sale. Each catalogue is joined once; the result is distinct over
its columns, since several e-mails or model names for one sale give several records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    as_date,
    brand,
    canonical_model,
    clean_landline,
    clean_mobile,
    client_segment,
    client_type,
    dealer_out,
    decode_opt_in,
    family_name,
    fleet_flag,
    gated_vin,
    given_name,
    new_or_used,
    order_description,
    route_mobile,
    showroom_out,
    staff_flag,
    vehicle_type_from_service,
    with_dial_code,
)
from ..operators.masters import (
    contact_emails,
    eligible_sales,
    end_customer_emails,
    exclude_keys,
    known_city_customers,
    with_buyer,
    with_model,
    with_best_email,
    with_policy,
    with_showroom,
)
from ..operators.skew import HOT_KEY_MIN_ROWS
from ..sources.tables import MasterTables

PROFILE_COLUMNS: tuple[str, ...] = (
    "customer_id", "given_name", "family_name", "second_surname", "company_name", "client_type",
    "client_sub_type", "order_type", "order_description", "email", "mobile", "language", "vin",
    "service_type", "plate", "brand", "model", "vehicle_type", "new_used", "order_reason", "dealer_code",
    "handover_date", "sales_advisor", "fuel_type", "client_segment", "staff_flag", "showroom_name",
    "consent_email", "consent_post", "consent_phone", "consent_sms", "fleet_flag", "policy_text",
)

LANGUAGE = "SPA"
FUEL_TYPE = "THERM"


def customer_profile(masters: MasterTables, keys: DataFrame | None = None,
                     hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The distinct records of :func:`profile_rows`."""
    return profile_rows(masters, keys, hot_key_min_rows).distinct()


def profile_rows(masters: MasterTables, keys: DataFrame | None = None,
                 hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The 33-column record per eligible, non-excluded sale with a known buyer, city and model; records may repeat.

    ``keys`` (a frame with ``vin``) restricts the sales first, so only their rows are joined. A
    buyer with at least ``hot_key_min_rows`` sales is salted. With a showroom table, the dealer code is
    that of the sale's showroom; with a department table, the buyer's city has to lie in a listed department.
    """
    sales = eligible_sales(masters.vehicles)
    if keys is not None:
        sales = sales.join(keys.select("vin").distinct(), "vin", "left_semi")
    sales = exclude_keys(sales, masters.excluded_vins)
    sales = with_model(sales, masters.vehicle_models)
    sales = with_policy(sales, masters.fleet_policies)
    if masters.showrooms is not None:
        sales = with_showroom(sales, masters.showrooms)
    else:
        sales = sales.withColumns({"bir_code": F.col("dealer_code"), "showroom_name": F.lit(None).cast("string")})

    buyers = known_city_customers(masters.customers, masters.cities, masters.departments).select(
        "customer_id", "id_type", "customer_code", "name", "surname", "landline", "mobile",
        F.col("email").alias("buyer_email"), "person_type", "opt_in",
    )
    rows = with_best_email(
        with_buyer(sales, buyers, hot_key_min_rows=hot_key_min_rows),
        contact_emails(masters.corporate_sales, masters.corporate_contacts),
        end_customer_emails(masters.corporate_sales, masters.customers),
        own="buyer_email",
    )

    t, m = clean_landline("landline"), clean_mobile("mobile")
    consent = decode_opt_in("opt_in")
    return rows.select(
        F.col("customer_id"),
        given_name("name", "surname").alias("given_name"),
        family_name("name", "surname").alias("family_name"),
        F.lit("").alias("second_surname"),
        F.lit("").alias("company_name"),
        client_type("name", "surname", "person_type").alias("client_type"),
        F.lit("").alias("client_sub_type"),
        F.col("person_type").alias("order_type"),
        order_description("person_type").alias("order_description"),
        F.col("best_email").alias("email"),
        with_dial_code(route_mobile(t, m)).alias("mobile"),
        F.lit(LANGUAGE).alias("language"),
        gated_vin("vin", "handover_at").alias("vin"),
        F.col("service_type"),
        F.lit("").alias("plate"),
        brand("handover_at").alias("brand"),
        canonical_model("model_name").alias("model"),
        vehicle_type_from_service("service_type", "handover_at").alias("vehicle_type"),
        new_or_used("handover_at").alias("new_used"),
        F.col("order_reason"),
        dealer_out("bir_code", "handover_at").alias("dealer_code"),
        as_date("handover_at").alias("handover_date"),
        F.lit("").alias("sales_advisor"),
        F.lit(FUEL_TYPE).alias("fuel_type"),
        client_segment("name", "surname", "person_type").alias("client_segment"),
        staff_flag("person_type").alias("staff_flag"),
        showroom_out("showroom_name", "handover_at").alias("showroom_name"),
        consent.alias("consent_email"),
        consent.alias("consent_post"),
        consent.alias("consent_phone"),
        consent.alias("consent_sms"),
        fleet_flag("policy_text", "name", "surname", "person_type").alias("fleet_flag"),
        F.col("policy_text"),
    )
