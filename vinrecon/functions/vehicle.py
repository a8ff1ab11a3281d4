"""Vehicle-side rules: dates as text, vehicle type, hand-over fields and canonical model names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, sanitize

DAY_FORMAT = "dd/MM/yyyy"
NOON_SUFFIX = " 12:00:00"
ISO_DAY_FORMAT = "yyyy-MM-dd"

# Canonical survey model names by the first word of the catalogue name (upper case), as the survey
# expects them, including the "KOKEOS" spelling and the trailing space after "OROCH".
CANONICAL_MODELS: dict[str, str] = {
    "SANDERO": "SANDERO II",
    "KOLEOS": "KOLEOS II",
    "KWID": "KWID MERCOSUR",
    "OROCH": "DUSTER OROCH ",
    "NEW": "KOKEOS II",
    "LOGAN": "SYMBOL II/LOGAN II",
    "CAPTUR": "KAPTUR/CAPTUR",
}

BRAND_CODE = "REN"
NEW_VEHICLE = "VN"


def date_text(col: Column | str) -> Column:
    """``dd/MM/yyyy``; null stays null."""
    return F.date_format(_col(col), DAY_FORMAT)


def noon_text(col: Column | str) -> Column:
    """``dd/MM/yyyy 12:00:00``; null stays null (``concat`` keeps nulls, unlike ``concat_ws``)."""
    return F.concat(date_text(col), F.lit(NOON_SUFFIX))


def as_date(col: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(col))


def vehicle_type_from_service(service_type: Column | str, handover_at: Column | str) -> Column:
    """'VP' for private service, 'VU' for public, ' ' otherwise; null before hand-over."""
    s = _col(service_type)
    return F.when(
        _col(handover_at).isNotNull(),
        F.when(s == "PAR", F.lit("VP")).when(s == "PUB", F.lit("VU")).otherwise(F.lit(" ")),
    )


def handed_over(handover_at: Column | str) -> Column:
    return _col(handover_at).isNotNull()


def gated_vin(vin: Column | str, handover_at: Column | str) -> Column:
    """The sanitised vin of a handed-over vehicle, else a single space."""
    return F.when(handed_over(handover_at), sanitize(vin, "vin")).otherwise(F.lit(" "))


def brand(handover_at: Column | str) -> Column:
    return F.when(handed_over(handover_at), F.lit(BRAND_CODE)).otherwise(F.lit(" "))


def new_or_used(handover_at: Column | str) -> Column:
    return F.when(handed_over(handover_at), F.lit(NEW_VEHICLE)).otherwise(F.lit(" "))


def dealer_out(dealer_code: Column | str, handover_at: Column | str) -> Column:
    """A single space for a handed-over vehicle with no dealer code, else the code as stored."""
    d = _col(dealer_code)
    return F.when(handed_over(handover_at) & d.isNull(), F.lit(" ")).otherwise(d)


def showroom_out(showroom_name: Column | str, handover_at: Column | str) -> Column:
    return F.when(handed_over(handover_at), _col(showroom_name)).otherwise(F.lit("no value"))


def canonical_model(model_name: Column | str) -> Column:
    """The survey's model name from the first word of the catalogue name.

    The first word is the text before the first space: a name with no space gives '', and a
    leading space makes the word ''. Known words map ignoring case; any other word is kept as
    stored with one space after it.
    """
    name = _col(model_name)
    pos = F.instr(name, " ")
    word = name.substr(F.lit(1), pos - 1)
    mapped = None
    for key, value in CANONICAL_MODELS.items():
        mapped = (F.when(F.upper(word) == key, F.lit(value)) if mapped is None
                  else mapped.when(F.upper(word) == key, F.lit(value)))
    mapped = mapped.otherwise(F.concat(word, F.lit(" ")))
    return F.when(name.isNull(), F.lit(None).cast("string")).when(pos == 0, F.lit("")).otherwise(mapped)
