"""Native column expressions shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise import config

# Blanks at either end of a value; Spark's trim() only strips spaces.
_EDGE_BLANKS = " \t"
_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"


def clean_text(col: Column | str) -> Column:
    """Strip spaces and tabs; the empty string and the literal ``nan`` become null."""
    c = F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_EDGE_BLANKS))
    return F.when((c == "") | (c == "nan"), F.lit(None).cast("string")).otherwise(c)


def parse_bool(col: Column | str) -> Column:
    """Yes/no, y/n, true/false and 1/0 in any case; anything else is null."""
    c = F.lower(clean_text(col))
    return (
        F.when(c.isin(*config.TRUE_TEXT), F.lit(True))
        .when(c.isin(*config.FALSE_TEXT), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_date(col: Column | str, pattern: str = config.RAW_DATE_PATTERN) -> Column:
    """Strict date parse of trimmed text; unparseable values become null."""
    return F.try_to_date(clean_text(col), pattern)


def parse_time(col: Column | str) -> Column:
    """``H:MM`` or ``HH:MM`` with hour 0-23 and minute 0-59, returned as ``HH:MM``."""
    return F.lpad(F.regexp_substr(clean_text(col), F.lit(_TIME)), 5, "0")


def hour_minute(hhmm: Column | str) -> tuple[Column, Column]:
    """Hour and minute of a normalised ``HH:MM`` string."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.substring(c, 1, 2).cast("int"), F.substring(c, 4, 2).cast("int")


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, on the double value.

    Scales, rounds to the nearest integer with ties to even and unscales, as
    NumPy does. Spark's ``bround`` works on the exact decimal expansion and
    differs on values such as 2.675.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_pct(num: Column, den: Column, places: int = 2, zero: float = 0.0) -> Column:
    """``num / den * 100`` rounded half to even; ``zero`` when the divisor is 0 or null."""
    raw = num.cast("double") / den.cast("double") * F.lit(100.0)
    return F.when(den.isNull() | (den == 0), F.lit(zero)).otherwise(round_half_even(raw, places))


def in_domain(col: Column | str, values: Sequence[str]) -> Column:
    """True when the value lies in the closed domain (null when the value is null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*values)


def domain_position(col: Column | str, values: Sequence[str]) -> Column:
    """0-based position of the value in an ordered domain; null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def slug(label: str) -> str:
    """Column-name form of a label: lower case, runs of non-alphanumerics as ``_``."""
    return re.sub(r"[^0-9a-zA-Z]+", "_", label).strip("_").lower()
