"""What the report should hold, from the reference SQL of its parts.

Each part's SQL runs over tables whose codes are replaced by row numbers, so that its result can be put
together row by row.
"""

from __future__ import annotations

from pathlib import Path

import pandas as pd

from tests.conftest import duck_views
from vinrecon.jobs import masters as jm

RECORDS_SQL = """
SELECT DISTINCT v.vin AS sale_vin, coalesce(v.customer_id, '') AS customer_id, coalesce(n.given_name, '') AS given_name,
  coalesce(n.family_name, '') AS family_name, e.best_email AS email, h.vin_out AS vin, v.service_type,
  coalesce(s.bir_code, '') AS bir_code, coalesce(s.showroom_name, '') AS showroom_name,
  coalesce(v.handover_at::DATE, DATE '1900-01-01') AS delivery_date, coalesce(v.order_reason, '') AS order_reason,
  o.consent_email, o.consent_post, o.consent_phone, o.consent_sms, t.client_type, coalesce(p.policy_text, '') AS policy_text
FROM numbered_vehicles v
JOIN numbered_customers c ON v.customer_id = c.customer_id AND v.id_type = c.id_type
JOIN cities ON c.city_code = cities.city_code JOIN departments d ON cities.department_code = d.department_code
JOIN names n ON n.customer_code = c.number JOIN types t ON t.customer_code = c.number JOIN opt_ins o ON o.customer_code = c.number
JOIN emails e ON e.vin = v.vin JOIN rooms s ON s.vin = v.number::VARCHAR
JOIN (SELECT DISTINCT * FROM handovers) h ON h.vin = v.vin AND (h.brand = 'REN') = (v.handover_at IS NOT NULL)
LEFT JOIN fleet_policies p ON v.policy_code = p.policy_code
WHERE v.model_code IN (SELECT model_code FROM vehicle_models) AND v.vin NOT IN (SELECT vin FROM excluded_vins)"""


def records(tables_dir: Path, day=None) -> pd.DataFrame:
    """Every vehicle's records; with ``day``, from the tables as they stood then."""
    con = duck_views(tables_dir)
    con.execute(f"CREATE VIEW departments AS SELECT * FROM read_parquet('{tables_dir}/departments.parquet')")
    if day is not None:
        con.execute(f"""CREATE OR REPLACE VIEW vehicles AS SELECT * REPLACE (
            CASE WHEN handover_at::DATE <= DATE '{day}' THEN handover_at END AS handover_at)
            FROM read_parquet('{tables_dir}/vehicles.parquet') WHERE sold_at IS NULL OR sold_at::DATE <= DATE '{day}'""")
        con.execute(f"""CREATE OR REPLACE VIEW excluded_vins AS SELECT *
            FROM read_parquet('{tables_dir}/excluded_vins.parquet') WHERE added_at::DATE <= DATE '{day}'""")
    for name in ("vehicles", "customers"):
        con.execute(f"CREATE TABLE numbered_{name} AS SELECT row_number() OVER () AS number, * FROM {name}")
    over = lambda sql, name, key: sql.replace(f"FROM {name}", f"FROM (SELECT * REPLACE (number AS {key}) FROM numbered_{name}) {name}")
    # Only sales of listed models give e-mails.
    listed = "(SELECT * FROM vehicles WHERE model_code IN (SELECT model_code FROM vehicle_models))"
    con.execute(f"CREATE TABLE emails AS SELECT DISTINCT vin, best_email FROM ({jm.BEST_CONTACT_EMAIL_SQL.replace('FROM vehicles', f'FROM {listed} vehicles')})")
    for table, sql in (("names", jm.GIVEN_FAMILY_NAMES_SQL), ("types", jm.CLIENT_TYPE_LABELS_SQL), ("opt_ins", jm.DECODE_OPT_IN_SQL)):
        con.execute(f"CREATE TABLE {table} AS {over(sql, 'customers', 'customer_code')}")
    rooms = jm.REPORT_SHOWROOM_FIELDS_SQL.replace("FROM vehicles", "FROM (SELECT * REPLACE (number::VARCHAR AS vin) FROM numbered_vehicles)")
    con.execute(f"CREATE TABLE rooms AS {rooms}")
    con.execute(f"CREATE TABLE handovers AS {jm.HANDOVER_FIELDS_SQL}")
    return con.execute(RECORDS_SQL).fetchdf()


def run_reports(tables_dir: Path, told, register: pd.DataFrame) -> pd.DataFrame:
    """The reports of all runs, given what they told of each vin and the register with ``arrived_on``."""
    told = pd.DataFrame(told, columns=["run_date", "vin", "status"]).drop_duplicates()
    changed = told[told["status"] == "changed"].assign(consent_changed="Si").drop(columns="status")
    statuses = told[told["status"] != "changed"]
    covered = statuses[["run_date", "vin"]].drop_duplicates().rename(columns={"vin": "sale_vin"})
    rows = covered.merge(records(tables_dir), on="sale_vin").drop(columns="sale_vin").drop_duplicates()
    known = rows[["run_date", "vin"]].drop_duplicates().merge(register, on="vin")
    known = known[known["arrived_on"] <= known["run_date"]]
    known["register_date"] = known["delivered_on"].map(lambda d: "" if pd.isna(d) else str(d)[:10])
    rows = rows.merge(known[["run_date", "vin", "register_date"]].drop_duplicates(), on=["run_date", "vin"], how="left")
    rows = rows.merge(statuses, on=["run_date", "vin"], how="left").merge(changed, on=["run_date", "vin"], how="left")
    return rows.fillna({"register_date": "", "consent_changed": "No"}).drop_duplicates()
