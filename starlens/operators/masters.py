"""Master records: repeated artist records merged into one row per artist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.text import name_keys
from starlens.operators.graph import connected

MASTER_FIELDS = ["name", "gender", "birth_date", "birth_place", "nationality", "country", "region", "province"]


def _filled(column: str):
    """The value where it is neither NULL nor blank."""
    return F.when(F.col(column).rlike("\\S"), F.col(column))


def same_artist(artists: DataFrame) -> DataFrame:
    """(``line_no``, ``first_line``): records joined by a shared source id or name key, over any number of steps.

    Every key links its records to the first of them, so a key shared by many records costs one link each.
    """
    named = name_keys(artists.select("line_no", "name", "id_author"), "name", "name_key")
    keys = named.select("line_no", F.explode(F.array(
        F.struct(F.lit("id").alias("kind"), _filled("id_author").alias("key")),
        F.struct(F.lit("name").alias("kind"), _filled("name_key").alias("key")))).alias("k")).where("k.key IS NOT NULL")
    firsts = keys.groupBy("k").agg(F.min("line_no").alias("first"))
    links = keys.join(firsts, "k").where("line_no != first").select(F.col("line_no").alias("a"), F.col("first").alias("b"))
    roots = connected(links).toDF("line_no", "root")
    return artists.select("line_no").join(roots, "line_no", "left").select("line_no", F.coalesce("root", "line_no").alias("first_line"))


def merge_artist_records(artists: DataFrame, fields: Sequence[str] = MASTER_FIELDS) -> DataFrame:
    """One row per artist: each field has its last filled value, whichever record that stands in."""
    rows = artists.join(same_artist(artists), "line_no")
    return rows.groupBy("first_line").agg(
        F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_set(_filled("id_author"))).alias("source_ids"),
        *[F.max_by(f, F.when(_filled(f).isNotNull(), F.col("line_no"))).alias(f) for f in fields])
