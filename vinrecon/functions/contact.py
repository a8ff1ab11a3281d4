"""Phone, e-mail and consent rules of the survey record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, is_blank, sanitize

# The e-mail sent when neither the buyer nor any corporate record has one.
DEFAULT_EMAIL = "casaatipico@notiene.com"

DIAL_CODE = "+57"
LANDLINE_DIGITS = 7
MOBILE_DIGITS = 10


def digits_only(col: Column | str) -> Column:
    """Every character that is not an ASCII digit removed; null stays null."""
    return F.regexp_replace(_col(col), r"[^0-9]", "")


def clean_landline(col: Column | str) -> Column:
    return digits_only(col)


def clean_mobile(col: Column | str, max_len: int = MOBILE_DIGITS) -> Column:
    """Digits only, cut to the first ``max_len`` characters."""
    return F.substring(digits_only(col), 1, max_len)


def route_landline(t: Column | str, m: Column | str) -> Column:
    """The number for the landline slot from the cleaned landline ``t`` and mobile ``m``.

    A seven-digit mobile moves to the landline slot and a ten-digit landline leaves it. A null in
    one slot makes the tests on it unknown, so a misplaced number in the other slot is lost.
    """
    t, m = _col(t), _col(m)
    return (
        F.when((F.length(t) != LANDLINE_DIGITS) & (F.length(m) == LANDLINE_DIGITS), m)
        .when(F.length(t) == MOBILE_DIGITS, F.lit(" "))
        .when((t.isNull() | (t == "")) & (F.length(m) != LANDLINE_DIGITS), F.lit(" "))
        .otherwise(t)
    )


def route_mobile(t: Column | str, m: Column | str) -> Column:
    t, m = _col(t), _col(m)
    return (
        F.when((F.length(t) == MOBILE_DIGITS) & (F.length(m) != MOBILE_DIGITS), t)
        .when(F.length(m) == LANDLINE_DIGITS, F.lit(" "))
        .otherwise(m)
    )


def with_dial_code(mobile: Column | str, dial_code: str = DIAL_CODE) -> Column:
    """``'+57 '`` and the number, or a single space when there is no number."""
    m = _col(mobile)
    return F.when(is_blank(m), F.lit(" ")).otherwise(F.concat(F.lit(dial_code + " "), m))


def best_email_stage1(own: Column | str, contact: Column | str) -> Column:
    """The buyer's e-mail, or the corporate contact's when the buyer has none.

    The blank test runs on the raw buyer value, so a buyer e-mail of ';' keeps the (then empty)
    buyer value and skips the contact.
    """
    return F.when(is_blank(own), sanitize(contact, "email")).otherwise(sanitize(own, "email"))


def best_email_fallback(end_customer: Column | str, default: str = DEFAULT_EMAIL) -> Column:
    """What a blank stage-one e-mail becomes: the end customer's, else the default address."""
    end = sanitize(end_customer, "email")
    return F.when(is_blank(end), F.lit(default)).otherwise(end)


def best_email(own: Column | str, contact: Column | str, end_customer: Column | str,
               default: str = DEFAULT_EMAIL) -> Column:
    """Buyer, else corporate contact, else end customer, else the default address."""
    stage1 = best_email_stage1(own, contact)
    return F.when(is_blank(stage1), best_email_fallback(end_customer, default)).otherwise(stage1)


def decode_opt_in(opt_in: Column | str) -> Column:
    """0 gives 'N', 1 gives 'Y', anything else 'no value'."""
    o = _col(opt_in)
    return F.when(o == 0, F.lit("N")).when(o == 1, F.lit("Y")).otherwise(F.lit("no value"))
