"""Partial dates: 'YYYY', 'YYYY-MM-00', 'YYYY-00-00' and date keys with unknown parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_date_text(c) -> Column:
    """The text a partial date is read from: trimmed, 'YYYY' -> 'YYYY-01-01', each '-00' -> '-01';
    NULL when shorter than 8 characters after that (so 'YYYY-MM' is NULL)."""
    s = F.trim(_col(c))
    s = F.when(s.rlike("^[0-9]{4}$"), F.concat(s, F.lit("-01-01"))).otherwise(F.replace(s, F.lit("-00"), F.lit("-01")))
    return F.when(F.length(s) >= 8, s)


def clean_date(c) -> Column:
    """A partial date text as a date, NULL where the text allows no valid 'YYYY-MM-DD' date."""
    s = clean_date_text(c)
    return F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def full_date_only(c) -> Column:
    """A date only when the text is a complete valid 'YYYY-MM-DD' date (no partial forms)."""
    s = F.trim(_col(c))
    return F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def date_key(y, m, d) -> Column:
    """``year*10000 + month*100 + day`` with 0 for unknown parts."""
    return _col(y) * 10000 + _col(m) * 100 + _col(d)


def key_date(y, m, d) -> Column:
    """The calendar date of a partial key: an unknown month or day becomes 1; NULL if not a valid date."""
    mm = F.when(_col(m) > 0, _col(m)).otherwise(F.lit(1))
    dd = F.when(_col(d) > 0, _col(d)).otherwise(F.lit(1))
    valid = (_col(y) >= 1) & (_col(y) <= 9999) & (mm <= 12) & (dd <= 31)
    text = F.format_string("%04d-%02d-%02d", _col(y), mm, dd)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def quarter(m) -> Column:
    """Quarter of a month; 0 when the month is unknown (0)."""
    return F.when(_col(m) == 0, F.lit(0)).otherwise(F.floor((_col(m) - 1) / 3).cast("int") + 1)


def season(m) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, other months Autumn; month 0 Unknown."""
    mm = _col(m)
    return (F.when(mm == 0, "Unknown")
            .when(mm.isin(12, 1, 2), "Winter")
            .when(mm.isin(3, 4, 5), "Spring")
            .when(mm.isin(6, 7, 8), "Summer")
            .otherwise("Autumn"))
