"""Feed-row rules: null and code normalisation, the survey-consent override and row validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CHANNEL_CONSENTS, PRIVATE_TYPE
from .text import _col


def blank_null(col: Column | str) -> Column:
    """Null becomes ``''``; everything else is kept as is."""
    return F.coalesce(_col(col), F.lit(""))


def integer_code(col: Column | str) -> Column:
    """Integer text for a code that parses as a decimal number (``'41001.0'`` to ``'41001'``).

    The number is truncated toward zero. Text that does not parse (``'+57 300...'``) is kept as
    is and null becomes ``''``. Parsing goes through ``decimal(38,10)`` because under ANSI rules a
    direct cast of ``'41001.0'`` to an integer fails, and a cast to a zero-scale decimal rounds.
    """
    c = _col(col)
    as_int = c.try_cast("decimal(38,10)").try_cast("bigint").cast("string")
    return F.coalesce(as_int, c, F.lit(""))


def override_condition(
    vehicle_type: Column | str = "vehicle_type",
    survey_consent: Column | str = "survey_consent",
    channels=CHANNEL_CONSENTS,
) -> Column:
    """All four channel consents exactly 'Y', a private vehicle and an explicit survey refusal 'N'.

    Comparisons are exact: 'y' or ' VP' do not qualify. Unknown (null) is treated as false.
    """
    cond = (_col(vehicle_type) == PRIVATE_TYPE) & (_col(survey_consent) == "N")
    for ch in channels:
        cond = cond & (_col(ch) == "Y")
    return F.coalesce(cond, F.lit(False))


def overridden_consent(survey_consent: Column | str = "survey_consent", condition: Column | None = None) -> Column:
    """Survey consent after the override rule."""
    cond = override_condition() if condition is None else condition
    return F.when(cond, F.lit("Y")).otherwise(_col(survey_consent))


def is_day_text(col: Column | str) -> Column:
    """A real calendar date written ``dd/MM/yyyy``."""
    c = _col(col)
    return c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & F.try_to_date(c, "dd/MM/yyyy").isNotNull()


def is_day_time_text(col: Column | str) -> Column:
    """A real calendar date and time written ``dd/MM/yyyy HH:mm:ss``."""
    c = _col(col)
    return (c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
            & F.try_to_timestamp(c, F.lit("dd/MM/yyyy HH:mm:ss")).isNotNull())
