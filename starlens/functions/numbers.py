"""Lenient number parsing for numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any bigint, with room for a fraction.
EXACT = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known_long(c) -> Column:
    """Text read as a decimal number and truncated toward zero; NULL where it is no number."""
    return _col(c).try_cast(EXACT).try_cast("bigint")


def safe_long(c) -> Column:
    """Text read as a decimal number and truncated toward zero; NULL, empty, NaN or junk gives 0.

    ``'12.7' -> 12``, ``'-12.7' -> -12``, ``'2019.0' -> 2019``, ``'1.5e3' -> 1500``.  Going through an exact
    decimal accepts decimal and exponent forms, keeps every digit, and refuses ``'12d'`` and ``'0x1p3'``, which a
    double would read.  The cast to ``bigint`` truncates; values out of range give NULL.
    """
    return F.coalesce(known_long(c), F.lit(0).cast("bigint"))


def safe_int(c) -> Column:
    """As :func:`safe_long`, as a 32-bit integer (values beyond its range give 0)."""
    return F.coalesce(_col(c).try_cast(EXACT).try_cast("int"), F.lit(0))


def safe_double(c) -> Column:
    """A double where NULL becomes 0.0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def text_to_double(c) -> Column:
    """Coordinate text to double: a decimal comma reads as a point; junk or NULL gives 0.0."""
    return F.coalesce(F.regexp_replace(F.trim(_col(c)), ",", ".").try_cast("double"), F.lit(0.0))


def is_junk_number(c) -> Column:
    """True when the text is present but does not read as a finite number."""
    blank = _col(c).isNull() | (F.trim(_col(c)) == "")
    return ~blank & _col(c).try_cast(EXACT).isNull()
