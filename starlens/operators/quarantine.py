"""Find track records that the warehouse would store with lost or impossible values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions import numbers, text
from starlens.operators.staging import LONG_NUMBERS
from starlens.sources.tables import AUDIO_FEATURES, NUMERIC_TEXT, TRACK_DOUBLES

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number_fault(name: str) -> Column:
    """What is wrong with a number stored as text; NULL if nothing. Missing text is no fault."""
    given = text.null_tokens(name)
    exact, rough = given.try_cast(numbers.EXACT), given.try_cast("double")
    largest = F.lit(2**63 - 1 if name in LONG_NUMBERS else 2**31 - 1)
    whole = F.when(F.abs(exact) < 1, 0).otherwise(exact)
    # Text beyond an exact decimal is a very large number, or a very small one that counts as 0.
    outside = F.when(exact.isNull(), F.abs(rough) >= 1).otherwise((whole < 0) | (F.floor(F.abs(whole)) > largest))
    return F.when(~given.rlike(_DECIMAL), "not a number").when(outside, "out of range")


def _date_fault() -> Column:
    """Whether year, month and day are no date, unless one of them has a fault of its own. An unknown month or day counts as 1."""
    year, month, day = (numbers.safe_int(text.null_tokens(name)) for name in ("year", "month", "day"))
    first = lambda part: F.when(part == 0, 1).otherwise(part)
    real = year.between(1, 9999) & F.format_string("%04d-%02d-%02d", year, first(month), first(day)).try_cast("date").isNotNull()
    sound = _number_fault("year").isNull() & _number_fault("month").isNull() & _number_fault("day").isNull()
    return F.when(sound & ~((year == 0) & (month == 0) & (day == 0)) & ~real, "no such date")


def track_faults() -> Column:
    """The faults of a track record: an array of (``field``, ``problem``), empty for a clean one."""
    problems = {"id": F.when(F.coalesce(F.col("id"), F.lit("")).rlike(r"^\s*$"), "missing")}
    problems |= {name: _number_fault(name) for name in NUMERIC_TEXT}
    problems |= {name: F.when(F.isnan(name) | (F.abs(F.col(name)) == float("inf")), "not a number") for name in TRACK_DOUBLES + AUDIO_FEATURES}
    problems["date"] = _date_fault()
    # Joining arrays of one fault or none is compiled code, where a filter over all fields would be interpreted for each row.
    none = F.array().cast("array<struct<field:string,problem:string>>")
    return F.flatten(F.array(*[F.when(problem.isNotNull(), F.array(F.struct(F.lit(name).alias("field"), problem.alias("problem")))).otherwise(none)
                               for name, problem in problems.items()]))
