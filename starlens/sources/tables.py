"""Declared schemas of the raw inputs and a loader that reads them by name.

Every table is read with its schema declared up front, so no job depends on
schema inference and a drifted file fails at the scan instead of later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


AUDIO_FEATURES = ["bpm", "rolloff", "flux", "rms", "flatness", "spectral_complexity", "pitch", "loudness"]
NUMERIC_TEXT = ["year", "month", "day", "disc_number", "track_number", "swear_it", "swear_en", "streams_1month"]
TRACK_DOUBLES = ["n_sentences", "n_tokens", "char_per_tok", "avg_token_per_clause", "duration_ms", "popularity"]

TRACKS_RAW = T.StructType(
    [T.StructField("rec_no", _L, True)]
    + _fields(["id", "id_artist", "id_album", "title", "primary_artist", "featured_artists", "album_name",
               "album_type", "album_release_date"], _S)
    + _fields(NUMERIC_TEXT, _S)
    + _fields(["swear_it_words", "swear_en_words"], T.ArrayType(_S))
    + _fields(TRACK_DOUBLES, _D)
    + _fields(AUDIO_FEATURES, _D)
    + [T.StructField("explicit", T.BooleanType(), True)]
    + _fields(["language", "lyrics", "video_id", "mood_tag"], _S)
    + [T.StructField("scraped_at", T.TimestampType(), True)]
)

ARTIST_TEXT_FIELDS = ["id_author", "name", "gender", "birth_date", "birth_place", "nationality", "description",
                      "country", "region", "province", "latitude", "longitude", "active_start", "active_end"]

ARTISTS_RAW = T.StructType([T.StructField("line_no", _L, True)] + _fields(ARTIST_TEXT_FIELDS, _S))

VIDEO_SEARCH = T.StructType(_fields(["query"], _S) + [T.StructField("rank", _I, True)] + _fields(["video_id"], _S))

VIDEO_ITEM = T.StructType([
    T.StructField("id", _S),
    T.StructField("statistics", T.StructType(_fields(["viewCount", "likeCount", "commentCount"], _S))),
    T.StructField("contentDetails", T.StructType(_fields(["duration", "definition"], _S))),
    T.StructField("snippet", T.StructType(_fields(["publishedAt", "categoryId"], _S))),
])

VIDEO_RESPONSES = T.StructType([
    T.StructField("batch_no", _L, True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("items", T.ArrayType(VIDEO_ITEM), True),
])

CANDIDATE = T.StructType([
    T.StructField("id", _S), T.StructField("name", _S), T.StructField("score", _I), T.StructField("type", _S),
    T.StructField("country", _S), T.StructField("disambiguation", _S),
    T.StructField("area", T.StructType([T.StructField("name", _S)])),
    T.StructField("aliases", T.ArrayType(T.StructType([T.StructField("name", _S)]))),
])

ARTIST_CANDIDATES = T.StructType([T.StructField("artist_name", _S), T.StructField("artists", T.ArrayType(CANDIDATE))])

ARTIST_LOOKUP = T.StructType([
    T.StructField("mbid", _S),
    T.StructField("begin_area", T.StructType(_fields(["id", "name"], _S))),
    T.StructField("life_span", T.StructType(_fields(["begin"], _S))),
])

AREA_LINKS = T.StructType(
    _fields(["area_id"], _S) + [T.StructField("position", _I)]
    + _fields(["type", "direction", "parent_id", "parent_name", "parent_type"], _S)
)

PLACE_OVERRIDES = T.StructType(_fields(["name", "birth_place", "province", "region", "country"], _S))

SCHEMAS = {
    "tracks_raw": TRACKS_RAW,
    "artists_raw": ARTISTS_RAW,
    "video_search": VIDEO_SEARCH,
    "video_responses": VIDEO_RESPONSES,
    "artist_candidates": ARTIST_CANDIDATES,
    "artist_lookup": ARTIST_LOOKUP,
    "area_links": AREA_LINKS,
    "place_overrides": PLACE_OVERRIDES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    path = os.path.join(folder, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class RawTables:
    """Lazy access to the raw inputs of one data folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]
