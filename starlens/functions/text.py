"""Text cleaning and name keys.

The name key used to match artist spellings is: curly quotes and backtick to
an apostrophe, dots and hyphens to spaces, compatibility decomposition with
combining marks removed, white space collapsed and trimmed, lowercase; empty
input gives NULL.  Spark has no Unicode normaliser built in, so the distinct
names with other than ASCII characters pass one vectorised Python function.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that become an apostrophe: right and left single quotation marks and the backtick.
APOSTROPHES = "’‘`"
# Characters that become a space before white space is collapsed.
SPACERS = ".-"
# White space of any script, and the control characters that separate records.
_SPACE = "[\\s\\x1C-\\x1F\\x85\\p{Z}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Ship this module's Python code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Letters apart from their marks, and compatibility forms as plain letters."""
    return names.str.normalize("NFKD")


def _key_of(decomposed: Column) -> Column:
    """Marks removed, white space collapsed and trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(decomposed, "\\p{M}+", ""), _SPACE, " ")))


def is_ascii(c) -> Column:
    return ~_col(c).rlike("[^\\x00-\\x7F]")


def name_keys(names: DataFrame, raw_col: str, key_col: str = "name_key") -> DataFrame:
    """Add ``key_col``, the name key of ``raw_col``, to a frame.

    All of it is Spark expressions but for the Unicode decomposition, which sees each distinct non-ASCII name once.
    """
    plain = F.translate(F.translate(F.col(raw_col), APOSTROPHES, "'" * len(APOSTROPHES)), SPACERS, " " * len(SPACERS))
    simple = is_ascii(raw_col) | F.col(raw_col).isNull()
    done = names.filter(simple).withColumn(key_col, F.when(F.col(raw_col) != "", _key_of(plain)))
    keys = names.filter(~simple).select(F.col(raw_col).alias("_raw")).distinct().withColumn(
        key_col, _key_of(_decomposed(F.translate(F.translate("_raw", APOSTROPHES, "'" * len(APOSTROPHES)), SPACERS, " " * len(SPACERS)))))
    other = names.filter(~simple).drop(key_col).join(keys, F.col(raw_col) == F.col("_raw")).drop("_raw")
    return done.unionByName(other)


def clean_text(c) -> Column:
    """NULL to empty text; line feed to a space; carriage return removed."""
    # Replaced by bytes: looking up each character, as a translation does, takes most of the time of long texts.
    return F.replace(F.replace(F.coalesce(_col(c), F.lit("")), F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(""))


def null_tokens(c) -> Column:
    """Surrounding white space removed; empty text and the word None become NULL."""
    s = F.btrim(_col(c), F.lit(" \t\n\x0B\f\r"))
    return F.when((s == "") | (s == "None"), F.lit(None).cast("string")).otherwise(s)


def split_names(c) -> Column:
    """Comma-separated names to an array: each trimmed, empties dropped, order kept."""
    parts = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def render_list(c) -> Column:
    """A list of strings rendered the way Python prints a list: ``['a', 'b']``; NULL gives ``[]``.

    An element holding an apostrophe and no double quote is wrapped in double quotes, as Python does.
    """
    def quote(x):
        escaped = F.regexp_replace(x, "\\\\", "\\\\\\\\")
        return F.when(x.contains("'") & ~x.contains('"'), F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.regexp_replace(escaped, "'", "\\\\'"), F.lit("'")))

    body = F.array_join(F.transform(F.coalesce(_col(c), F.array().cast("array<string>")), quote), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))
