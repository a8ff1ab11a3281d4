"""The 33-column profile and the 19-column audit sheet of two hand-worked vehicles, and the report as written."""

from __future__ import annotations

from datetime import date, datetime

from vinrecon.plans.profile import customer_profile
from vinrecon.plans.report import REPORT_HEADINGS, audit_report
from vinrecon.session import new_work_dir
from vinrecon.sources.feed_csv import write_report
from vinrecon.sources.tables import MasterTables


def _masters(spark) -> MasterTables:
    """Made-up masters: ANA's car is handed over; a company's isn't yet, and its e-mail comes from the sale's contact."""
    table = spark.createDataFrame
    return MasterTables(
        vehicles=table([
            ("V;1", "100", 1, "M1", datetime(2025, 3, 1, 9), "77", datetime(2025, 3, 9, 15), "PAR", "VENTA", 5, 8),
            ("V2", "900", 2, "M2", datetime(2025, 4, 1, 9), "78", None, "PUB", None, None, None)],
            "vin string, customer_id string, id_type int, model_code string, sold_at timestamp_ntz, dealer_code string, "
            "handover_at timestamp_ntz, service_type string, order_reason string, showroom_id long, policy_code int"),
        customers=table([
            (1, "100", 1, "ANA", "PEÑA", "601-2345678", "3101234567", "ana@x.test", 1, 1, 11),
            (2, "900", 2, "FLOTAS LTDA", ".", None, " ", " ", 2, None, 11)],
            "customer_code long, customer_id string, id_type int, name string, surname string, landline string, "
            "mobile string, email string, person_type int, opt_in int, city_code int"),
        corporate_sales=table([("V2", 7, None)], "vin string, contact_id long, end_customer_code long"),
        corporate_contacts=table([(7, "LUZ", "luz@x.test;")], "contact_id long, contact_name string, email string"),
        vehicle_models=table([("M1", "SANDERO LIFE"), ("M2", "KWID ZEN")], "model_code string, model_name string"),
        cities=table([(11, 3, "CALI")], "city_code int, department_code int, city_name string"),
        fleet_policies=table([(8, "PROXIMIDAD 3")], "policy_code int, policy_text string"),
        excluded_vins=table([], "vin string, added_at timestamp_ntz"),
        showrooms=table([(5, "7600", "SALA SUR")], "showroom_id long, bir_code string, showroom_name string"),
        departments=table([(3, "VALLE")], "department_code long, department_name string"))


def test_profile_values(spark):
    ana, company = sorted(customer_profile(_masters(spark)).collect(), key=lambda r: r.customer_id)
    assert ana.asDict() == dict(
        customer_id="100", given_name="ANA", family_name="PEÑA", second_surname="", company_name="", client_type="Persona Natural",
        client_sub_type="", order_type=1, order_description="Persona fisica", email="ana@x.test", mobile="+57 3101234567",
        language="SPA", vin="V1", service_type="PAR", plate="", brand="REN", model="SANDERO II", vehicle_type="VP", new_used="VN",
        order_reason="VENTA", dealer_code="7600", handover_date=date(2025, 3, 9), sales_advisor="", fuel_type="THERM",
        client_segment=" ", staff_flag="N", showroom_name="SALA SUR", consent_email="Y", consent_post="Y", consent_phone="Y",
        consent_sms="Y", fleet_flag="N", policy_text="PROXIMIDAD 3")
    assert company.asDict() == dict(
        customer_id="900", given_name=" ", family_name="FLOTAS LTDA", second_surname="", company_name="", client_type="Empresa",
        client_sub_type="", order_type=2, order_description=" ", email="luz@x.test", mobile=" ", language="SPA", vin=" ",
        service_type="PUB", plate="", brand=" ", model="KWID MERCOSUR", vehicle_type=None, new_used=" ", order_reason=None,
        dealer_code=None, handover_date=None, sales_advisor="", fuel_type="THERM", client_segment="Independent", staff_flag=" ",
        showroom_name="no value", consent_email="no value", consent_post="no value", consent_phone="no value",
        consent_sms="no value", fleet_flag="N", policy_text=None)


def test_audit_sheet_values(spark):
    table = spark.createDataFrame
    register = table([("V1", date(2025, 3, 7)), ("V1", None)], "vin string, delivered_on date")
    statuses = table([("V;1", "No"), ("V1", "Si"), ("V2", "Reenvio")], "vin string, status string")
    sheet = audit_report(_masters(spark), register, statuses, table([("V1",)], "vin string"))
    ana = ("100", "ANA", "PEÑA", "ana@x.test", "V1", "PAR", "7600", "SALA SUR", "2025-03-09", "VENTA", "Y", "Y", "Y", "Y",
           "Persona Natural", "PROXIMIDAD 3")
    company = ("900", " ", "FLOTAS LTDA", "luz@x.test", " ", "PUB", "", "no value", "1900-01-01", "", *["no value"] * 4, "Empresa", "")
    want = {(*ana, "2025-03-07", "Si", "Si"), (*ana, "", "Si", "Si"), (*company, "", None, "No")}
    assert sheet.columns == list(REPORT_HEADINGS) and {tuple(r) for r in sheet.collect()} == want

    for fmt in ("parquet", "csv"):  # repeats go, and the key column takes its readers' name
        path = new_work_dir(spark, "report")
        write_report(sheet.unionByName(sheet), path, fmt=fmt, key="Nombre Cliente", key_name="Nombre")
        back = spark.read.parquet(path) if fmt == "parquet" else spark.read.csv(path, sep=";", header=True, nullValue="\u0000")
        assert back.count() == 3 and back.columns[1] == "Nombre"
