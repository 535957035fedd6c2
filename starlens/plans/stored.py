"""Reports over a stored warehouse, without the raw records or the session that loaded it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import reports
from starlens.session import pin
from starlens.sources.warehouse import WAREHOUSE_SCHEMAS


def stored_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The warehouse tables by name, read from the folder that the database lies in."""
    return {name: spark.read.schema(schema).parquet(os.path.join(location, name)) for name, schema in WAREHOUSE_SCHEMAS.items()}


def stored_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts with the attributes that reports read from their date, sound and track."""
    time = tables["dim_time"].select("date_id", "year", "month", "day", "quarter", "season")
    track = tables["dim_track"].select("track_id", "explicit", "n_tokens")
    facts = tables["fact_streams"].join(time, "date_id", "left").join(tables["dim_sound"].select("sound_id", "mood"), "sound_id", "left")
    return facts.join(track, "track_id", "left").withColumn("rec_no", F.col("fact_id"))


def business_reports(fact: DataFrame, bridge: DataFrame, artists: DataFrame) -> dict[str, DataFrame]:
    """The seven reports by name."""
    # Both trend reports count the same flags.
    flags = pin(reports.track_flags(fact, reports.baseline_value(fact)))
    return {
        "songs_per_artist_year": reports.songs_per_artist_year(fact, bridge, artists),
        "season_ratio": reports.season_ratio(fact, artists),
        "region_mood_ratio": reports.region_mood_ratio(fact, artists),
        "trending_main": reports.main_trends(flags, artists),
        "trending_featured": reports.featured_trends(flags, bridge, artists),
        "virality_explicit": reports.virality_explicit(fact),
        "collaboration_lift": reports.collaboration_lift(fact, bridge),
    }


def stored_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    tables = stored_tables(spark, location)
    return business_reports(pin(stored_facts(tables)), tables["bridge_track_artist"], tables["dim_artist"])
