"""Staging of raw records: typed, trimmed fields in file order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import numbers, text
from starlens.sources.tables import ARTIST_TEXT_FIELDS, NUMERIC_TEXT

log = logging.getLogger(__name__)

LONG_NUMBERS = {"streams_1month"}


def stage_tracks(tracks_raw: DataFrame) -> DataFrame:
    """Track records typed: text trimmed (empty or 'None' to NULL), numbers as text parsed leniently
    (NULL or junk to 0), lists, doubles and booleans unchanged.  One row per input row."""
    out = []
    for field in tracks_raw.schema.fields:
        name = field.name
        if name in NUMERIC_TEXT:
            parsed = numbers.safe_long(name) if name in LONG_NUMBERS else numbers.safe_int(name)
            out.append(parsed.alias(name))
        elif isinstance(field.dataType, T.StringType):
            out.append(text.null_tokens(name).alias(name))
        else:
            out.append(F.col(name))
    return tracks_raw.select(*out)


def junk_number_counts(tracks_raw: DataFrame) -> DataFrame:
    """Per numeric-text column, how many rows hold text that is not a number (one row)."""
    return tracks_raw.agg(*[F.count_if(numbers.is_junk_number(c)).alias(c) for c in NUMERIC_TEXT])


def stage_artists(artists_raw: DataFrame) -> DataFrame:
    """Artist records as text: each field trimmed, empty or 'None' to NULL; coordinates also as
    doubles (decimal comma read as a point, junk or NULL to 0.0)."""
    cols = [F.col("line_no")] + [text.null_tokens(c).alias(c) for c in ARTIST_TEXT_FIELDS]
    staged = artists_raw.select(*cols)
    return staged.withColumn("latitude_value", numbers.text_to_double("latitude")).withColumn(
        "longitude_value", numbers.text_to_double("longitude"))


def log_junk_counts(tracks_raw: DataFrame) -> dict:
    counts = junk_number_counts(tracks_raw).first().asDict()
    log.info("rows with junk numeric text: %s", counts)
    return counts
