"""Master-data jobs: eligible sales, lookups, cleansing rules, the customer profile and the audit report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    brand,
    canonical_model,
    clean_landline,
    clean_mobile,
    client_segment,
    client_type,
    dealer_out,
    decode_opt_in,
    family_name,
    fleet_flag as fleet_flag_rule,
    gated_vin,
    given_name,
    is_company,
    new_or_used,
    order_description,
    route_landline,
    route_mobile,
    sanitize,
    staff_flag,
    vehicle_type_from_service as vehicle_type_rule,
    with_dial_code,
)
from ..functions.names import COMPANY_PREFIXES, PATTERN_SETS
from ..operators import masters as M
from ..operators.quality import survey_coverage
from ..plans.profile import customer_profile as build_profile
from ..plans.reconcile import reconcile_run
from ..plans.records import RecordStore
from ..plans.report import audit_report as build_report
from ..session import new_work_dir
from ..sources.tables import load_master_tables, load_reconcile_inputs, read_table
from .reconcile import AS_OF, LOOKBACK_DAYS, RECONCILE_STAGES_SQL, corrected_feed

_BLOCKED = ", ".join(f"'{c}'" for c in M.BLOCKED_DEALERS)


def _company_sql(x: str, pattern_set: str) -> str:
    tests = [f"starts_with(upper(rtrim({x})), '{p}')" for p in COMPANY_PREFIXES]
    tests += [f"ends_with(upper(rtrim({x})), ' {s}')" for s in PATTERN_SETS[pattern_set]]
    return "coalesce(" + " OR ".join(tests) + ", false)"


_BREAKERS = "chr(10) || chr(13) || ';'"

ELIGIBLE_VEHICLE_SALES_SQL = f"""
SELECT vin, customer_id, id_type, dealer_code, sold_at FROM vehicles
WHERE sold_at IS NOT NULL AND dealer_code IS NOT NULL AND dealer_code NOT IN ({_BLOCKED})"""

REPORT_SHOWROOM_FIELDS_SQL = """
SELECT v.vin, CASE WHEN v.handover_at IS NOT NULL THEN coalesce(s.bir_code, ' ') ELSE s.bir_code END AS bir_code,
       CASE WHEN v.handover_at IS NOT NULL THEN s.showroom_name ELSE 'no value' END AS showroom_name
FROM vehicles v LEFT JOIN showrooms s ON v.showroom_id = s.showroom_id"""

SHOWROOM_SURVEY_COVERAGE_SQL = RECONCILE_STAGES_SQL + f""",
sold AS (
  SELECT DISTINCT coalesce(s.bir_code, ' ') AS bir_code, v.vin
  FROM vehicles v LEFT JOIN showrooms s ON v.showroom_id = s.showroom_id
  WHERE v.sold_at IS NOT NULL AND v.dealer_code IS NOT NULL AND v.dealer_code NOT IN ({_BLOCKED})
    AND v.handover_at IS NOT NULL AND v.service_type = 'PAR'),
flags AS (
  SELECT bir_code, vin IN (SELECT vin FROM reg) AS confirmed,
         vin IN (SELECT vin FROM output WHERE vin IS NOT NULL) AS surveyed FROM sold)
SELECT bir_code, count(*) AS vehicles, count(*) FILTER (confirmed) AS confirmed,
       count(*) FILTER (surveyed) AS surveyed, count(*) FILTER (surveyed) / count(*) AS coverage
FROM flags GROUP BY bir_code"""

SALES_WITH_BUYER_SQL = f"""
SELECT s.vin, c.customer_code FROM ({ELIGIBLE_VEHICLE_SALES_SQL}) s
JOIN customers c ON s.customer_id = c.customer_id AND s.id_type = c.id_type"""

CORPORATE_CONTACT_EMAIL_SQL = """
SELECT s.vin, s.contact_id, c.email AS contact_email
FROM corporate_sales s LEFT JOIN corporate_contacts c ON s.contact_id = c.contact_id"""

END_CUSTOMER_EMAIL_SQL = """
SELECT s.vin, s.end_customer_code, c.email
FROM corporate_sales s JOIN customers c ON s.end_customer_code = c.customer_code"""

VEHICLES_WITH_MODEL_SQL = """
SELECT v.vin, v.model_code, m.model_name FROM vehicles v JOIN vehicle_models m ON v.model_code = m.model_code"""

BUYERS_IN_KNOWN_CITIES_SQL = """
SELECT customer_code, city_code FROM customers
WHERE city_code IN (SELECT city_code FROM cities WHERE department_code IS NOT NULL)"""

VEHICLES_WITH_FLEET_POLICY_SQL = """
SELECT v.vin, v.policy_code, p.policy_text FROM vehicles v LEFT JOIN fleet_policies p ON v.policy_code = p.policy_code"""

REPORT_VIN_EXCLUSION_SQL = """
SELECT vin, customer_id, id_type FROM vehicles WHERE vin NOT IN (SELECT vin FROM excluded_vins)"""

REPORT_REGISTER_DATE_SQL = f"""
WITH g AS (SELECT CASE WHEN handover_at IS NOT NULL THEN translate(vin, {_BREAKERS} || '"', '') ELSE ' ' END AS gated_vin
           FROM vehicles)
SELECT g.gated_vin, coalesce(strftime(d.delivered_on, '%Y-%m-%d'), '') AS register_date
FROM g LEFT JOIN deliveries d ON d.vin = g.gated_vin"""

CANONICAL_MODEL_NAMES_SQL = """
WITH w AS (SELECT model_code, model_name, instr(model_name, ' ') AS pos,
                  substr(model_name, 1, instr(model_name, ' ') - 1) AS word FROM vehicle_models)
SELECT model_code, model_name,
  CASE WHEN model_name IS NULL THEN NULL WHEN pos = 0 THEN ''
       WHEN upper(word) = 'SANDERO' THEN 'SANDERO II' WHEN upper(word) = 'KOLEOS' THEN 'KOLEOS II'
       WHEN upper(word) = 'KWID' THEN 'KWID MERCOSUR' WHEN upper(word) = 'OROCH' THEN 'DUSTER OROCH '
       WHEN upper(word) = 'NEW' THEN 'KOKEOS II' WHEN upper(word) = 'LOGAN' THEN 'SYMBOL II/LOGAN II'
       WHEN upper(word) = 'CAPTUR' THEN 'KAPTUR/CAPTUR' ELSE word || ' ' END AS canonical_model
FROM w"""

SANITIZE_TEXT_PROFILES_SQL = f"""
SELECT customer_code,
  translate(email, ',' || {_BREAKERS} || '"', ' ') AS email_clean,
  translate(name, ',£¥' || {_BREAKERS}, ' ÑÑ') AS given_clean,
  translate(name, '£' || {_BREAKERS} || '"', 'Ñ') AS full_name_clean,
  translate(surname, ',£¥' || {_BREAKERS} || '"', ' ÑÑ') AS surname_clean
FROM customers"""

CLEAN_PHONE_NUMBERS_SQL = """
SELECT customer_code, regexp_replace(landline, '[^0-9]', '', 'g') AS landline_clean,
       substr(regexp_replace(mobile, '[^0-9]', '', 'g'), 1, 10) AS mobile_clean
FROM customers"""

ROUTE_PHONE_NUMBERS_SQL = f"""
WITH p AS ({CLEAN_PHONE_NUMBERS_SQL}),
r AS (SELECT customer_code,
  CASE WHEN length(landline_clean) <> 7 AND length(mobile_clean) = 7 THEN mobile_clean
       WHEN length(landline_clean) = 10 THEN ' '
       WHEN (landline_clean IS NULL OR landline_clean = '') AND length(mobile_clean) <> 7 THEN ' '
       ELSE landline_clean END AS landline,
  CASE WHEN length(landline_clean) = 10 AND length(mobile_clean) <> 10 THEN landline_clean
       WHEN length(mobile_clean) = 7 THEN ' '
       ELSE mobile_clean END AS mobile
  FROM p)
SELECT customer_code, landline, mobile,
  CASE WHEN mobile IS NULL OR trim(mobile, ' ') = '' THEN ' ' ELSE '+57 ' || mobile END AS mobile_dial
FROM r"""

COMPANY_NAME_FLAGS_SQL = f"""
SELECT customer_code, {_company_sql('name', 'A')} AS name_set_a, {_company_sql('surname', 'A')} AS surname_set_a,
       {_company_sql('name', 'B')} AS name_set_b, {_company_sql('surname', 'B')} AS surname_set_b
FROM customers"""

GIVEN_FAMILY_NAMES_SQL = f"""
SELECT customer_code,
  CASE WHEN upper(rtrim(name)) = 'POR DEFINIR' THEN ' '
       WHEN upper(rtrim(name)) = upper(rtrim(surname)) THEN ' '
       WHEN {_company_sql('name', 'B')} OR {_company_sql('surname', 'B')} THEN ' '
       WHEN name IS NOT NULL THEN translate(name, ',£¥' || {_BREAKERS}, ' ÑÑ')
       ELSE ' ' END AS given_name,
  CASE WHEN upper(rtrim(name)) = 'POR DEFINIR' THEN ' '
       WHEN surname IS NULL THEN name
       WHEN {_company_sql('name', 'B')} THEN name
       WHEN length(rtrim(name)) > length(rtrim(surname)) AND contains(upper(rtrim(name)), upper(rtrim(surname)))
            THEN translate(name, '£' || {_BREAKERS} || '"', 'Ñ')
       ELSE translate(surname, ',£¥' || {_BREAKERS} || '"', ' ÑÑ') END AS family_name
FROM customers"""

_COMPANY_A = f"({_company_sql('name', 'A')} OR {_company_sql('surname', 'A')})"

CLIENT_TYPE_LABELS_SQL = f"""
SELECT customer_code,
  CASE WHEN {_COMPANY_A} THEN 'Empresa' WHEN person_type = 1 THEN 'Persona Natural'
       WHEN person_type = 2 THEN 'Persona Juridica' ELSE ' ' END AS client_type,
  CASE WHEN {_COMPANY_A} OR coalesce(person_type = 2, false) THEN 'Independent' ELSE ' ' END AS client_segment,
  CASE WHEN person_type = 1 THEN 'Persona fisica' ELSE ' ' END AS order_description,
  CASE WHEN person_type = 1 THEN 'N' ELSE ' ' END AS staff_flag
FROM customers"""

# The fleet flag per eligible sale and buyer row (the sale's own policy code).
FLEET_FLAG_SQL = f"""
WITH s AS (SELECT vin, customer_id, id_type, policy_code FROM vehicles
           WHERE sold_at IS NOT NULL AND dealer_code IS NOT NULL AND dealer_code NOT IN ({_BLOCKED}))
SELECT s.vin, c.customer_code,
  CASE WHEN coalesce(contains(lower(p.policy_text), 'proximidad'), false) OR coalesce(c.person_type = 2, false)
            OR {_company_sql('c.name', 'A')} OR {_company_sql('c.surname', 'A')} THEN 'N' ELSE 'Y' END AS fleet_flag
FROM s JOIN customers c ON s.customer_id = c.customer_id AND s.id_type = c.id_type
LEFT JOIN fleet_policies p ON s.policy_code = p.policy_code"""

VEHICLE_TYPE_FROM_SERVICE_SQL = """
SELECT vin, CASE WHEN handover_at IS NULL THEN NULL WHEN service_type = 'PAR' THEN 'VP'
                 WHEN service_type = 'PUB' THEN 'VU' ELSE ' ' END AS vehicle_type
FROM vehicles"""

HANDOVER_FIELDS_SQL = f"""
SELECT vin,
  CASE WHEN handover_at IS NOT NULL THEN translate(vin, {_BREAKERS} || '"', '') ELSE ' ' END AS vin_out,
  CASE WHEN handover_at IS NOT NULL THEN 'REN' ELSE ' ' END AS brand,
  CASE WHEN handover_at IS NOT NULL THEN 'VN' ELSE ' ' END AS new_used,
  CASE WHEN handover_at IS NOT NULL AND dealer_code IS NULL THEN ' ' ELSE dealer_code END AS dealer_out
FROM vehicles"""

DECODE_OPT_IN_SQL = """
WITH d AS (SELECT customer_code, CASE WHEN opt_in = 0 THEN 'N' WHEN opt_in = 1 THEN 'Y' ELSE 'no value' END AS c
           FROM customers)
SELECT customer_code, c AS consent_email, c AS consent_post, c AS consent_phone, c AS consent_sms FROM d"""

_S_EMAIL = "translate({x}, ',' || chr(10) || chr(13) || ';' || '\"', ' ')"


def _s(x: str) -> str:
    return _S_EMAIL.format(x=x)


def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR ltrim({x}, ' ') = '')"


BEST_CONTACT_EMAIL_SQL = f"""
WITH b AS (
  SELECT s.vin, c.customer_code, c.email FROM ({ELIGIBLE_VEHICLE_SALES_SQL}) s
  JOIN customers c ON s.customer_id = c.customer_id AND s.id_type = c.id_type),
k AS ({CORPORATE_CONTACT_EMAIL_SQL}),
e AS ({END_CUSTOMER_EMAIL_SQL}),
x AS (
  SELECT b.vin, b.customer_code, b.email, k.contact_email, e.email AS end_email
  FROM b LEFT JOIN k ON b.vin = k.vin LEFT JOIN e ON b.vin = e.vin),
s1 AS (SELECT *, CASE WHEN {_blank_sql('email')} THEN {_s('contact_email')} ELSE {_s('email')} END AS st1 FROM x),
s2 AS (SELECT *, CASE WHEN {_blank_sql('st1')} THEN {_s('end_email')} ELSE st1 END AS st2 FROM s1)
SELECT DISTINCT vin, customer_code,
  CASE WHEN {_blank_sql('st2')} THEN 'casaatipico@notiene.com' ELSE st2 END AS best_email
FROM s2"""


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def _vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicles")


def eligible_vehicle_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold vehicles not sold through a blocked dealer."""
    return M.eligible_sales(_vehicles(spark, tables_dir)).select("vin", "customer_id", "id_type", "dealer_code", "sold_at")


def sales_with_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible sale with its buyer rows, by id number and id type."""
    sales = M.eligible_sales(_vehicles(spark, tables_dir))
    return M.with_buyer(sales, _customers(spark, tables_dir), ["customer_code"]).select("vin", "customer_code")


def corporate_contact_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact e-mail of each corporate sale, null when the contact is unknown."""
    return M.contact_emails(read_table(spark, tables_dir, "corporate_sales"), read_table(spark, tables_dir, "corporate_contacts"))


def end_customer_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The e-mail of the end customer of each corporate sale."""
    return M.end_customer_emails(read_table(spark, tables_dir, "corporate_sales"), _customers(spark, tables_dir))


def best_contact_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's contact e-mail: buyer, else corporate contact, else end customer, else the default."""
    sales = M.eligible_sales(_vehicles(spark, tables_dir))
    buyers = M.with_buyer(sales, _customers(spark, tables_dir), ["customer_code", "email"]).select(
        "vin", "customer_code", "email"
    )
    return M.best_emails(buyers, corporate_contact_email(spark, tables_dir), end_customer_email(spark, tables_dir))


def vehicles_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with their catalogue model name; unknown models drop out."""
    return M.with_model(_vehicles(spark, tables_dir), read_table(spark, tables_dir, "vehicle_models")).select(
        "vin", "model_code", "model_name"
    )


def buyers_in_known_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose city exists with a known department."""
    return M.known_city_customers(_customers(spark, tables_dir), read_table(spark, tables_dir, "cities")).select(
        "customer_code", "city_code"
    )


def vehicles_with_fleet_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with their fleet policy text."""
    return M.with_policy(_vehicles(spark, tables_dir), read_table(spark, tables_dir, "fleet_policies")).select(
        "vin", "policy_code", "policy_text"
    )


def report_vin_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles not on the report exclusion list."""
    return M.exclude_keys(_vehicles(spark, tables_dir), read_table(spark, tables_dir, "excluded_vins")).select(
        "vin", "customer_id", "id_type"
    )


def report_register_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register delivery date of each handed-over vehicle as yyyy-MM-dd text."""
    return M.register_dates(_vehicles(spark, tables_dir), read_table(spark, tables_dir, "deliveries"))


def canonical_model_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue model name with the survey's canonical name."""
    models = read_table(spark, tables_dir, "vehicle_models")
    return models.select("model_code", "model_name", canonical_model("model_name").alias("canonical_model"))


def sanitize_text_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer e-mail and names under the text profiles."""
    return _customers(spark, tables_dir).select(
        "customer_code",
        sanitize("email", "email").alias("email_clean"),
        sanitize("name", "given").alias("given_clean"),
        sanitize("name", "full_name").alias("full_name_clean"),
        sanitize("surname", "surname").alias("surname_clean"),
    )


def clean_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer phones reduced to digits; mobiles cut to ten characters."""
    return _customers(spark, tables_dir).select(
        "customer_code", clean_landline("landline").alias("landline_clean"), clean_mobile("mobile").alias("mobile_clean")
    )


def route_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer phones moved to the right slot, and the mobile with its dial code."""
    t, m = clean_landline("landline"), clean_mobile("mobile")
    routed = _customers(spark, tables_dir).select(
        "customer_code", route_landline(t, m).alias("landline"), route_mobile(t, m).alias("mobile")
    )
    return routed.withColumn("mobile_dial", with_dial_code("mobile"))


def company_name_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company flags of each customer's name and surname under both pattern sets."""
    return _customers(spark, tables_dir).select(
        "customer_code",
        is_company("name", "A").alias("name_set_a"),
        is_company("surname", "A").alias("surname_set_a"),
        is_company("name", "B").alias("name_set_b"),
        is_company("surname", "B").alias("surname_set_b"),
    )


def given_family_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given and family name sent in the survey."""
    return _customers(spark, tables_dir).select(
        "customer_code", given_name("name", "surname").alias("given_name"), family_name("name", "surname").alias("family_name")
    )


def client_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client type, segment, order description and staff flag of each customer."""
    return _customers(spark, tables_dir).select(
        "customer_code",
        client_type("name", "surname", "person_type").alias("client_type"),
        client_segment("name", "surname", "person_type").alias("client_segment"),
        order_description("person_type").alias("order_description"),
        staff_flag("person_type").alias("staff_flag"),
    )


def fleet_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each eligible sale counts as a fleet sale for the survey."""
    sales = M.with_policy(M.eligible_sales(_vehicles(spark, tables_dir)), read_table(spark, tables_dir, "fleet_policies"))
    rows = M.with_buyer(sales, _customers(spark, tables_dir), ["customer_code", "name", "surname", "person_type"])
    return rows.select("vin", "customer_code",
                       fleet_flag_rule("policy_text", "name", "surname", "person_type").alias("fleet_flag"))


def vehicle_type_from_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private or public vehicle type of handed-over vehicles, from their service type."""
    return _vehicles(spark, tables_dir).select("vin", vehicle_type_rule("service_type", "handover_at").alias("vehicle_type"))


def handover_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that exist only once a vehicle is handed over."""
    return _vehicles(spark, tables_dir).select(
        "vin",
        gated_vin("vin", "handover_at").alias("vin_out"),
        brand("handover_at").alias("brand"),
        new_or_used("handover_at").alias("new_used"),
        dealer_out("dealer_code", "handover_at").alias("dealer_out"),
    )


def decode_opt_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer's information opt-in as four channel consents."""
    consent = decode_opt_in("opt_in")
    return _customers(spark, tables_dir).select(
        "customer_code", consent.alias("consent_email"), consent.alias("consent_post"),
        consent.alias("consent_phone"), consent.alias("consent_sms"),
    )


def report_showroom_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer code and showroom name that the audit report shows for each vehicle."""
    vehicles = read_table(spark, tables_dir, "vehicles")
    return M.with_showroom(vehicles, read_table(spark, tables_dir, "showrooms")).select("vin", "bir_code", "showroom_name")


def showroom_survey_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer code: private vehicles handed over, confirmed delivered, and with a survey sent."""
    sales = M.eligible_sales(read_table(spark, tables_dir, "vehicles")).where(
        "handover_at IS NOT NULL AND service_type = 'PAR'")
    return survey_coverage(M.with_showroom(sales, read_table(spark, tables_dir, "showrooms")),
                           read_table(spark, tables_dir, "deliveries"), corrected_feed(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33-column customer and vehicle record of every eligible, non-excluded sale."""
    return build_profile(load_master_tables(spark, tables_dir))


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19-column audit sheet of one run (as of 2026-01-01, 90 days)."""
    inputs = load_reconcile_inputs(spark, tables_dir)
    result = reconcile_run(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, AS_OF, LOOKBACK_DAYS)
    root = new_work_dir(spark, "audit")
    result.statuses(cap=None).write.parquet(f"{root}/statuses")
    result.changed_vins(0).write.parquet(f"{root}/changed_vins")
    statuses, changed = spark.read.parquet(f"{root}/statuses"), spark.read.parquet(f"{root}/changed_vins")
    return build_report(load_master_tables(spark, tables_dir), inputs.deliveries, statuses, changed)



def report_record_history(spark: SparkSession, tables_dir: str, catch_up_days: int = 90) -> DataFrame:
    """The report's record of every vehicle with the days on which it held.

    The store is first brought up to ``catch_up_days`` before the last known sale, hand-over or exclusion and
    then up to that day, as a regular job does that finds a store some weeks old.
    """
    masters = load_master_tables(spark, tables_dir)
    last = (masters.vehicles.select(F.greatest("sold_at", "handover_at").alias("at"))
            .unionByName(masters.excluded_vins.select(F.col("added_at").alias("at"))).agg(F.to_date(F.max("at"))).first()[0])
    store = RecordStore(spark, new_work_dir(spark, "report-records"))
    last = last or date.today()
    for day in (last - timedelta(days=catch_up_days), last):
        store.update(masters, day)
    return store.read()
