"""Hand-worked cases for every branch of the cleansing rules, on rows the tests build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vinrecon.functions import (
    DEFAULT_EMAIL,
    best_email,
    canonical_model,
    clean_landline,
    clean_mobile,
    client_type,
    family_name,
    given_name,
    integer_code,
    is_company,
    route_landline,
    route_mobile,
    sanitize,
    with_dial_code,
)

NAMES = [
    # name, surname, given, family, client type (person type 1)
    ("ANA", "RUIZ", "ANA", "RUIZ", "Persona Natural"),
    ("POR DEFINIR", "RUIZ", " ", " ", "Persona Natural"),
    ("RUIZ", "RUIZ", " ", "RUIZ", "Persona Natural"),
    ("ACME SAS", "ACME HOLDING LTDA", " ", "ACME SAS", "Empresa"),
    ("ACME SA", "RUIZ", "ACME SA", "RUIZ", "Empresa"),
    ("ACME S.A", "RUIZ", " ", "ACME S.A", "Persona Natural"),
    ("ANA", "LEASING SUR", " ", "LEASING SUR", "Empresa"),
    ("ANA;", None, "ANA", "ANA;", "Persona Natural"),
    ("ANA,RUIZ", "RUIZ", "ANA RUIZ", "ANA,RUIZ", "Persona Natural"),
    ("I¥IGO", '"MU£OZ"', "IÑIGO", "MUÑOZ", "Persona Natural"),
    (None, "RUIZ", " ", "RUIZ", "Persona Natural"),
    ("acme ltda ", "RUIZ", " ", "acme ltda ", "Empresa"),
]


def test_name_rules(spark):
    df = spark.createDataFrame([(n, s) for n, s, *_ in NAMES], "name string, surname string")
    got = df.select(
        given_name("name", "surname").alias("g"),
        family_name("name", "surname").alias("f"),
        client_type("name", "surname", F.lit(1)).alias("t"),
    ).collect()
    assert [(r.g, r.f, r.t) for r in got] == [(g, f, t) for _, _, g, f, t in NAMES]


PHONES = [
    # landline in, mobile in, landline, mobile, with dial code
    ("2345678", "3001234567", "2345678", "3001234567", "+57 3001234567"),
    ("3001234567", "2345678", "2345678", "3001234567", "+57 3001234567"),
    ("3001234567", "3109876543", " ", "3109876543", "+57 3109876543"),
    ("", "2345678", "2345678", " ", " "),
    (None, "2345678", None, " ", " "),
    ("3001234567", None, " ", None, " "),
    (None, "3001234567", " ", "3001234567", "+57 3001234567"),
    # the dial code of a mobile is kept as digits and the whole is cut to ten characters
    ("601-234-5678", "+57 300 123 4567 99", " ", "5730012345", "+57 5730012345"),
]


def test_phone_rules(spark):
    df = spark.createDataFrame([(t, m) for t, m, *_ in PHONES], "t string, m string")
    t, m = clean_landline("t"), clean_mobile("m")
    got = df.select(route_landline(t, m).alias("l"), route_mobile(t, m).alias("mo")) \
        .select("l", "mo", with_dial_code("mo").alias("d")).collect()
    assert [(r.l, r.mo, r.d) for r in got] == [(a, b, c) for _, _, a, b, c in PHONES]


EMAILS = [
    # buyer, contact, end customer, result; addresses are made up for the test
    ('"a@example.com";', "b@example.com", "c@example.com", "a@example.com"),
    (" ", "b@example.com", "c@example.com", "b@example.com"),
    (None, None, "c@example.com", "c@example.com"),
    (";", "b@example.com", "c@example.com", "c@example.com"),
    ("", None, None, DEFAULT_EMAIL),
    ("x,y@example.com", None, None, "x y@example.com"),
]


def test_email_rule(spark):
    df = spark.createDataFrame([e[:3] for e in EMAILS], "own string, contact string, ends string")
    got = df.select(best_email("own", "contact", "ends").alias("e")).collect()
    assert [r.e for r in got] == [e[3] for e in EMAILS]


MODELS = [
    ("SANDERO LIFE", "SANDERO II"),
    ("KOLEOS ZEN", "KOLEOS II"),
    ("KWID ZEN", "KWID MERCOSUR"),
    ("OROCH ZEN", "DUSTER OROCH "),
    ("NEW KOLEOS", "KOKEOS II"),
    ("LOGAN LIFE", "SYMBOL II/LOGAN II"),
    ("CAPTUR ZEN", "KAPTUR/CAPTUR"),
    ("DUSTER ZEN", "DUSTER "),
    ("KWID", ""),
    (None, None),
    ("  sandero life", " "),
    ("sandero life", "SANDERO II"),
]


def test_canonical_models(spark):
    df = spark.createDataFrame([(m,) for m, _ in MODELS], "name string")
    assert [r.c for r in df.select(canonical_model("name").alias("c")).collect()] == [c for _, c in MODELS]


@pytest.mark.parametrize("text,profile,expected", [
    ('A;B\nC\r"D",E', "email", "ABCD E"),
    ('A;B\nC\r"D",E£¥', "given", 'ABC"D" EÑÑ'),
    ('A;B"C",D£¥', "full_name", "ABC,DÑ¥"),
    ('A;B"C",D£¥', "surname", "ABC DÑÑ"),
    ('VF1;"X"\n', "vin", "VF1X"),
    ("  keep  case ", "email", "  keep  case "),
])
def test_sanitize_profiles(spark, text, profile, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(sanitize("x", profile).alias("y")).first().y == expected


@pytest.mark.parametrize("value,expected", [
    ("3001234567.0", "3001234567"), ("41001", "41001"), ("+57 3001234567", "+57 3001234567"),
    (None, ""), ("", ""), ("(601) 2345678", "(601) 2345678"), ("12.9", "12"), ("-7.5", "-7"),
])
def test_integer_codes(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x string")
    assert df.select(integer_code("x").alias("y")).first().y == expected


@pytest.mark.parametrize("name,set_a,set_b", [
    ("ACME SA", True, False), ("ACME S.A", False, True), ("ACME S.A.", True, True), ("banco sur", True, True),
    ("ACME LTDA   ", True, True), ("SAS", False, False), (None, False, False), ("MARIA SAS", True, True),
])
def test_company_patterns(spark, name, set_a, set_b):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(is_company("n", "A").alias("a"), is_company("n", "B").alias("b")).first()
    assert (row.a, row.b) == (set_a, set_b)
