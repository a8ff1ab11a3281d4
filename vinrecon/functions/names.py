"""Company detection and the name, client-type and fleet rules of the survey record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, fold, sanitize

# Legal-form prefixes that mark a company name (matched at the start, no word boundary).
COMPANY_PREFIXES: tuple[str, ...] = (
    "COOPERATIVA",
    "BANCO",
    "BBVA",
    "CONSULTORES",
    "TRANSPORTES",
    "SUPERTIENDAS",
    "DROGUERIAS",
    "LEASING",
    "TECNOLOGIA",
    "INVERSORA",
)

# Legal-form suffixes shared by both pattern sets (matched after a space at the end).
COMPANY_SUFFIXES: tuple[str, ...] = ("S.A.", "SAS", "S.A.S", "S.A.S.", "S A", "LTDA")

# Set A adds "SA" and drives client type, segment and fleet flag.
# Set B adds "S.A" and drives the given and family names.
PATTERN_SETS: dict[str, tuple[str, ...]] = {
    "A": COMPANY_SUFFIXES + ("SA",),
    "B": COMPANY_SUFFIXES + ("S.A",),
}

PLACEHOLDER_NAME = "POR DEFINIR"


def is_company(col: Column | str, pattern_set: str = "A") -> Column:
    """True when the name, upper-cased without trailing spaces, has a legal prefix or suffix.

    Null is never a company (the result is false, not null).
    """
    x = fold(col)
    tests = [x.startswith(p) for p in COMPANY_PREFIXES]
    tests += [x.endswith(" " + s) for s in PATTERN_SETS[pattern_set]]
    hit = tests[0]
    for t in tests[1:]:
        hit = hit | t
    return F.coalesce(hit, F.lit(False))


def given_name(name: Column | str, surname: Column | str) -> Column:
    """First name for the survey: blank for placeholders, repeated names and company names."""
    n, s = _col(name), _col(surname)
    return (
        F.when(fold(n) == PLACEHOLDER_NAME, F.lit(" "))
        .when(fold(n) == fold(s), F.lit(" "))
        .when(is_company(n, "B") | is_company(s, "B"), F.lit(" "))
        .when(n.isNotNull(), sanitize(n, "given"))
        .otherwise(F.lit(" "))
    )


def family_name(name: Column | str, surname: Column | str) -> Column:
    """Family name for the survey: the surname, or the whole name of a company.

    A name longer than the surname that contains it (literally, ignoring case and trailing spaces)
    is taken whole; an empty surname is contained in every name.
    """
    n, s = _col(name), _col(surname)
    contains = (F.length(F.rtrim(n)) > F.length(F.rtrim(s))) & (F.instr(fold(n), fold(s)) > 0)
    return (
        F.when(fold(n) == PLACEHOLDER_NAME, F.lit(" "))
        .when(s.isNull(), n)
        .when(is_company(n, "B"), n)
        .when(contains, sanitize(n, "full_name"))
        .otherwise(sanitize(s, "surname"))
    )


def client_type(name: Column | str, surname: Column | str, person_type: Column | str) -> Column:
    p = _col(person_type)
    return (
        F.when(is_company(name, "A") | is_company(surname, "A"), F.lit("Empresa"))
        .when(p == 1, F.lit("Persona Natural"))
        .when(p == 2, F.lit("Persona Juridica"))
        .otherwise(F.lit(" "))
    )


def client_segment(name: Column | str, surname: Column | str, person_type: Column | str) -> Column:
    company = is_company(name, "A") | is_company(surname, "A") | F.coalesce(_col(person_type) == 2, F.lit(False))
    return F.when(company, F.lit("Independent")).otherwise(F.lit(" "))


def order_description(person_type: Column | str) -> Column:
    return F.when(_col(person_type) == 1, F.lit("Persona fisica")).otherwise(F.lit(" "))


def staff_flag(person_type: Column | str) -> Column:
    return F.when(_col(person_type) == 1, F.lit("N")).otherwise(F.lit(" "))


def fleet_flag(policy_text: Column | str, name: Column | str, surname: Column | str,
               person_type: Column | str) -> Column:
    """'N' for proximity-policy, legal-person or company buyers, else 'Y'."""
    not_fleet = (
        F.coalesce(F.lower(_col(policy_text)).contains("proximidad"), F.lit(False))
        | F.coalesce(_col(person_type) == 2, F.lit(False))
        | is_company(name, "A")
        | is_company(surname, "A")
    )
    return F.when(not_fleet, F.lit("N")).otherwise(F.lit("Y"))
