"""Cleansing rules against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vinrecon.functions import canonical_model, clean_mobile, integer_code, is_company, sanitize
from vinrecon.functions.names import COMPANY_PREFIXES, PATTERN_SETS
from vinrecon.functions.text import SANITIZE_PROFILES
from vinrecon.functions.vehicle import CANONICAL_MODELS

ALPHABET = st.sampled_from(list("AB Sa.;,\"\n\r£¥Ñ0123456789-+()LTDBANCO"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=60)
NUMBERS = st.lists(
    st.one_of(st.none(), st.from_regex(r"\A[ ]?-?[0-9]{1,12}(\.[0-9]{0,3})?[ ]?\Z"), st.text(ALPHABET, max_size=8)),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def _py_sanitize(x, profile):
    if x is None:
        return None
    mapped, replacement, removed = SANITIZE_PROFILES[profile]
    table = {ord(a): b for a, b in zip(mapped, replacement)}
    table.update({ord(c): None for c in "\n\r;" + removed})
    return x.translate(table)


def _py_company(x, pattern_set):
    if x is None:
        return False
    folded = x.rstrip(" ").upper()
    return any(folded.startswith(p) for p in COMPANY_PREFIXES) or any(
        folded.endswith(" " + s) for s in PATTERN_SETS[pattern_set]
    )


def _py_integer_code(x):
    if x is None:
        return ""
    try:
        value = Decimal(x.strip())
    except InvalidOperation:
        return x
    if not value.is_finite():
        return x
    return str(int(value))


def _py_model(name):
    if name is None:
        return None
    if " " not in name:
        return ""
    word = name[: name.index(" ")]
    return CANONICAL_MODELS.get(word.upper(), word + " ")


@SETTINGS
@given(values=TEXTS)
def test_sanitize_matches_python(spark, values):
    df = _frame(spark, values)
    for profile in SANITIZE_PROFILES:
        got = [r.y for r in df.select(sanitize("x", profile).alias("y")).collect()]
        assert got == [_py_sanitize(v, profile) for v in values], profile


@SETTINGS
@given(values=TEXTS)
def test_company_flags_match_python(spark, values):
    df = _frame(spark, values)
    rows = df.select(is_company("x", "A").alias("a"), is_company("x", "B").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(_py_company(v, "A"), _py_company(v, "B")) for v in values]


@SETTINGS
@given(values=NUMBERS)
def test_integer_codes_match_python(spark, values):
    got = [r.y for r in _frame(spark, values).select(integer_code("x").alias("y")).collect()]
    assert got == [_py_integer_code(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_mobiles_are_digits_cut_to_ten(spark, values):
    got = [r.y for r in _frame(spark, values).select(clean_mobile("x").alias("y")).collect()]
    want = [None if v is None else "".join(ch for ch in v if ch in "0123456789")[:10] for v in values]
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("SANDERO KWIDnewlogan ")), max_size=14)),
                       min_size=1, max_size=40))
def test_canonical_models_match_python(spark, values):
    got = [r.y for r in _frame(spark, values).select(canonical_model("x").alias("y")).collect()]
    assert got == [_py_model(v) for v in values]
