"""Text cleansing rules as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that break a ';' file line; every profile removes them.
_LINE_BREAKERS = "\n\r;"

# Text profiles: (characters mapped, their replacements, characters removed).
# '£' and '¥' are how 'Ñ' arrives after a code-page mix-up.
SANITIZE_PROFILES: dict[str, tuple[str, str, str]] = {
    "email": (",", " ", '"'),
    "given": (",£¥", " ÑÑ", ""),
    "full_name": ("£", "Ñ", '"'),
    "surname": (",£¥", " ÑÑ", '"'),
    "vin": ("", "", '"'),
}


def sanitize(col: Column | str, profile: str) -> Column:
    """Strip characters that would break the ';' feed and repair a mis-encoded 'Ñ'.

    One ``translate`` per profile: mapped characters first, then the removed ones, which have no
    counterpart and so are deleted. Nothing is trimmed and case is kept; null stays null.
    """
    mapped, replacement, removed = SANITIZE_PROFILES[profile]
    return F.translate(_col(col), mapped + _LINE_BREAKERS + removed, replacement)


def is_blank(col: Column | str) -> Column:
    """True for null, ``''`` or spaces only."""
    c = _col(col)
    return c.isNull() | (F.ltrim(c) == "")


def fold(col: Column | str) -> Column:
    """Comparison form that ignores case and trailing spaces."""
    return F.upper(F.rtrim(_col(col)))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
