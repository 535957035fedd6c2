"""Star schema build: raw tracks and artist records to six dimensions, a bridge and a fact.

Grain: one fact per kept track (first record per exact title and primary
artist, in file order).  The track's own partial date is the fact's date.

Scale notes
-----------
* The first records are found and numbered by their keys alone. Kept tracks
  then take their numbers once, without the long texts (pinned in the
  checkpoint folder), and every fact-sized table but the track table derives
  from that frame by projection.
* Lyrics and word lists make up most of the records. They are moved once, and
  only for a table that has them (:meth:`StarBuilder.records`).
* Artist maps are artist-sized; AQE broadcasts them when they are small and
  splits skewed partitions (one artist may own a large share of tracks) when
  they are not.
* :meth:`StarBuilder.fact_wide` carries the dimension attributes that are pure
  functions of the fact row (date parts, season, mood, explicit flag), so
  reports read them without joining fact-sized dimensions back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import bands, dates, numbers, text
from starlens.operators import enrich, ordering
from starlens.session import pin, work_dir
from starlens.sources.tables import AUDIO_FEATURES

DIM_TIME_SENTINEL = (0, "1900-01-01", 0, 0, 0, 0, "Unknown")

# Long columns that kept tracks leave in the raw records (see ``StarBuilder.records``).
TEXT_COLUMNS = ["lyrics", "swear_it_words", "swear_en_words"]

# Columns of kept tracks carried with their main artist (see ``StarBuilder.resolved``).
RESOLVED_COLUMNS = ["track_no", "track_id", "rec_no", "id_album", "date_id", "y", "m", "d", "streams_1month",
                    "popularity", "mood_tag", "explicit", "n_tokens", "main_artist_id"]


def track_id_text(n) -> "F.Column":
    """'TR' followed by the number zero-padded to at least six digits."""
    return F.format_string("TR%06d", n)


def first_records(tracks: DataFrame) -> DataFrame:
    """(``title``, ``primary_artist``, ``rec_no``) of the first record per exact title and primary artist."""
    return tracks.groupBy("title", "primary_artist").agg(F.min("rec_no").alias("rec_no"))


def numbered_records(tracks: DataFrame, numbers: DataFrame) -> DataFrame:
    """The records that ``numbers`` names by title, primary artist and ``rec_no``, with its other columns and ``track_id``.

    Only the short rows of ``numbers`` are held in memory; the records are neither sorted nor gathered.
    """
    chosen = numbers.withColumnsRenamed({"title": "_title", "primary_artist": "_artist", "rec_no": "_rec_no"}).hint("shuffle_hash")
    same = (F.col("rec_no") == F.col("_rec_no")) & F.col("title").eqNullSafe(F.col("_title")) & F.col("primary_artist").eqNullSafe(F.col("_artist"))
    return tracks.join(chosen, same).drop("_title", "_artist", "_rec_no").withColumn("track_id", track_id_text(F.col("track_no")))


def with_dates(tracks: DataFrame) -> DataFrame:
    """Add the parsed date parts ``y``, ``m``, ``d`` and the key ``date_id`` of each track."""
    return tracks.withColumn("y", numbers.safe_int("year")).withColumn("m", numbers.safe_int("month")).withColumn(
        "d", numbers.safe_int("day")).withColumn("date_id", dates.date_key("y", "m", "d").cast("int"))


class StarBuilder:
    """Builds the star lazily from raw frames; each table is a DataFrame planned on first use."""

    def __init__(self, tracks_raw: DataFrame, artists_raw: DataFrame, video_search: DataFrame | None = None,
                 video_responses: DataFrame | None = None, folder: str | None = None):
        self.folder = folder
        self.tracks_raw = tracks_raw
        self.artists_raw = artists_raw
        self.video_search = video_search
        self.video_responses = video_responses

    @cached_property
    def run_folder(self) -> str:
        return self.folder or work_dir(self.tracks_raw.sparkSession, "star")

    def _pin(self, df: DataFrame, name: str) -> DataFrame:
        return pin(df, self.run_folder, name)

    # ---- kept tracks -------------------------------------------------------------------------
    @cached_property
    def track_numbers(self) -> DataFrame:
        """(title, primary_artist, rec_no, track_no) of kept tracks, numbered 1..n by ``rec_no``."""
        return self._pin(ordering.sequential_ids(first_records(self.tracks_raw), "rec_no", "track_no"), "track_numbers")

    @cached_property
    def kept(self) -> DataFrame:
        """Kept tracks with ``track_no``, ``track_id`` and parsed date parts, without the long texts (materialised once)."""
        rows = self._pin(with_dates(numbered_records(self.tracks_raw.drop(*TEXT_COLUMNS), self.track_numbers)), "kept")
        self.repeated = rows.count() > self.track_numbers.count()
        return self._pin(rows.dropDuplicates(["track_no"]), "kept_once") if self.repeated else rows

    def records(self, numbers: DataFrame | None = None) -> DataFrame:
        """Kept tracks with every raw column; ``numbers`` may bring further columns to ``track_numbers``."""
        if set(TEXT_COLUMNS) <= set(self.kept.columns):
            return self.kept
        rows = numbered_records(self.tracks_raw, self.track_numbers if numbers is None else numbers)
        # Records that repeat a number, title and artist count once.
        return rows.dropDuplicates(["track_no"]) if self.repeated else rows

    # ---- artists -----------------------------------------------------------------------------
    @cached_property
    def named_records(self) -> DataFrame:
        """Artist records with a non-empty name, with their name key."""
        named = self.artists_raw.filter(F.col("name").isNotNull() & (F.col("name") != ""))
        return text.name_keys(named, "name", "name_key")

    @cached_property
    def record_owner_by_name(self) -> DataFrame:
        """Name key -> line_no of the last named record with that key."""
        return (self.named_records.filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
                .groupBy("name_key").agg(F.max("line_no").alias("_owner_line")))

    @cached_property
    def featured_names(self) -> DataFrame:
        """(track_no, track_id, pos, feat_name, name_key): split featured names of kept tracks."""
        exploded = self.kept.select("track_no", "track_id", F.posexplode(text.split_names("featured_artists"))
                                    .alias("pos", "feat_name"))
        return text.name_keys(exploded, "feat_name", "name_key")

    @cached_property
    def artist_ids(self) -> DataFrame:
        """Every artist with its id: named records 1..n by line_no, then featured names that match
        no record n+1.. in first-seen order (track order, then list position) with that spelling.

        Both populations are numbered in one pass over a tiered order, so the featured ids start
        right after the records without a separate count.
        """
        records = self.named_records.select(
            F.lit(0).alias("_tier"), F.col("line_no").alias("_o1"), F.lit(0).alias("_o2"), "line_no", "name_key",
            "name")
        unmatched = self.featured_names.join(self.record_owner_by_name.select("name_key"), "name_key", "left_anti")
        firsts = unmatched.groupBy("name_key").agg(F.min(F.struct("track_no", "pos", "feat_name")).alias("_f"))
        feats = firsts.select(F.lit(1).alias("_tier"), F.col("_f.track_no").alias("_o1"),
                              F.col("_f.pos").alias("_o2"), F.lit(None).cast("bigint").alias("line_no"), "name_key",
                              F.col("_f.feat_name").alias("name"))
        both = records.unionByName(feats)
        bucket = [F.col("_tier"), F.floor(F.col("_o1") / F.lit(1 << 16))]
        numbered = ordering.sequential_ids(both, ["_tier", "_o1", "_o2"], "artist_id", bucket_by=bucket)
        return self._pin(numbered.select("artist_id", "line_no", "name_key", "name",
                                         (F.col("_tier") == 1).alias("from_tracks")), "artist_ids")

    @cached_property
    def named_artists(self) -> DataFrame:
        """Named artist records with their ``artist_id``."""
        ids = self.artist_ids.filter(~F.col("from_tracks")).select("line_no", "artist_id")
        return self.named_records.join(ids, "line_no")

    @cached_property
    def featured_only(self) -> DataFrame:
        return self.artist_ids.filter(F.col("from_tracks")).select("artist_id", "name_key", "name")

    @cached_property
    def id_map(self) -> DataFrame:
        """Source artist id -> artist_id of the last named record carrying it."""
        return (self.named_artists.filter(F.col("id_author").isNotNull() & (F.col("id_author") != ""))
                .groupBy("id_author").agg(F.max_by("artist_id", "line_no").alias("artist_id")))

    @cached_property
    def record_name_map(self) -> DataFrame:
        """Name key -> artist_id of the last named record with that key."""
        ids = self.artist_ids.filter(~F.col("from_tracks")).select(F.col("line_no").alias("_owner_line"), "artist_id")
        return self.record_owner_by_name.join(ids, "_owner_line").select("name_key", "artist_id")

    @cached_property
    def name_map(self) -> DataFrame:
        """Name key -> artist_id over records and featured-only artists."""
        return self.record_name_map.unionByName(self.featured_only.select("name_key", "artist_id"))

    @cached_property
    def dim_artist_full(self) -> DataFrame:
        """Artist dimension with every attribute (the contract columns are a projection of it)."""
        a = self.named_artists
        records = a.select(
            "artist_id", "name", "gender", dates.clean_date("birth_date").alias("birth_date"), "birth_place",
            "nationality", "description", "country", "region", "province",
            numbers.text_to_double("latitude").alias("latitude"), numbers.text_to_double("longitude").alias("longitude"),
            dates.clean_date("active_start").alias("active_start"), dates.clean_date("active_end").alias("active_end"),
            F.lit(False).alias("from_tracks"), "name_key")
        feats = self.featured_only.select("artist_id", "name", F.lit(True).alias("from_tracks"), "name_key")
        return records.unionByName(feats, allowMissingColumns=True)

    @cached_property
    def dim_artist(self) -> DataFrame:
        return self.dim_artist_full.select("artist_id", "name", "gender", "birth_date", "country", "region",
                                           "province", "from_tracks")

    @cached_property
    def resolved(self) -> DataFrame:
        """Fact columns of kept tracks plus ``main_artist_id``, materialised once so that fact rows never need a
        fact-sized join again.  The main artist is the owner of the track's source artist id, else
        the smallest artist_id whose name key equals the primary artist's key; NULL when neither."""
        k = self.kept
        by_id = k.join(self.id_map.withColumnRenamed("artist_id", "_by_id"),
                       k["id_artist"] == F.col("id_author"), "left").drop("id_author")
        keyed = text.name_keys(by_id, "primary_artist", "_pkey")
        first_by_key = self.dim_artist_full.groupBy("name_key").agg(F.min("artist_id").alias("_by_name"))
        resolved = keyed.join(first_by_key, keyed["_pkey"] == first_by_key["name_key"], "left")
        out = resolved.withColumn("main_artist_id", F.coalesce("_by_id", "_by_name"))
        # Only what the fact, the bridge and the main-artist map read.
        return self._pin(out.select(*RESOLVED_COLUMNS), "resolved")

    @cached_property
    def main_artist(self) -> DataFrame:
        """(track_no, main_artist_id) of kept tracks."""
        return self.resolved.select("track_no", "main_artist_id")

    @cached_property
    def bridge(self) -> DataFrame:
        """One row per (track_id, artist_id): 'Main' wins over 'Featured'; repeats collapse."""
        main = (self.resolved.filter(F.col("main_artist_id").isNotNull())
                .select("track_id", F.col("main_artist_id").alias("artist_id"), F.lit(0).alias("_prio")))
        feat = (self.featured_names.join(self.name_map, "name_key")
                .select("track_id", "artist_id", F.lit(1).alias("_prio")))
        both = main.unionByName(feat).groupBy("track_id", "artist_id").agg(F.min("_prio").alias("_prio"))
        return self._pin(both.select("track_id", "artist_id",
                                     F.when(F.col("_prio") == 0, "Main").otherwise("Featured").alias("role")), "bridge")

    # ---- dimensions from kept tracks ----------------------------------------------------------
    @cached_property
    def dim_time(self) -> DataFrame:
        spark = self.kept.sparkSession
        firsts = (self.kept.filter(F.col("date_id") != 0)
                  .groupBy("date_id").agg(F.min_by(F.struct("y", "m", "d"), "track_no").alias("p")))
        observed = firsts.select(
            F.col("date_id"), dates.key_date("p.y", "p.m", "p.d").alias("full_date"),
            F.col("p.y").alias("year"), F.col("p.m").alias("month"), F.col("p.d").alias("day"),
            dates.quarter("p.m").alias("quarter"), dates.season("p.m").alias("season"))
        sentinel = spark.createDataFrame([DIM_TIME_SENTINEL], "date_id int, full_date string, year int, month int, "
                                                              "day int, quarter int, season string")
        sentinel = sentinel.withColumn("full_date", F.to_date("full_date"))
        return observed.unionByName(sentinel)

    @cached_property
    def dim_album(self) -> DataFrame:
        firsts = (self.kept.filter(F.col("id_album").isNotNull() & (F.col("id_album") != ""))
                  .groupBy("id_album").agg(F.min_by(F.struct("album_name", "album_release_date", "album_type"),
                                                    "rec_no").alias("a")))
        return firsts.select(F.col("id_album").alias("album_id"), F.col("a.album_name").alias("title"),
                             dates.clean_date("a.album_release_date").alias("release_date"),
                             F.col("a.album_type").alias("album_type"))

    @cached_property
    def dim_sound(self) -> DataFrame:
        return self.kept.select(F.col("track_no").alias("sound_id"),
                                *[numbers.safe_double(f).alias(f) for f in AUDIO_FEATURES],
                                F.col("mood_tag").alias("mood"))

    @cached_property
    def dim_track_full(self) -> DataFrame:
        return self.records().select(
            "track_id", "title", "language", F.coalesce("explicit", F.lit(False)).alias("explicit"),
            numbers.safe_int("disc_number").alias("disc_number"), numbers.safe_int("track_number").alias("track_number"),
            numbers.safe_double("duration_ms").alias("duration_ms"), numbers.safe_int("swear_it").alias("swear_it"),
            numbers.safe_int("swear_en").alias("swear_en"), numbers.safe_double("n_sentences").alias("n_sentences"),
            numbers.safe_double("n_tokens").alias("n_tokens"), numbers.safe_double("char_per_tok").alias("char_per_tok"),
            numbers.safe_double("avg_token_per_clause").alias("avg_token_per_clause"),
            text.render_list("swear_it_words").alias("swear_it_words"),
            text.render_list("swear_en_words").alias("swear_en_words"), text.clean_text("lyrics").alias("lyrics"))

    @cached_property
    def dim_track(self) -> DataFrame:
        return self.dim_track_full.select("track_id", "title", "language", "explicit", "track_number", "duration_ms",
                                          "swear_it", "swear_en", "n_tokens", "swear_it_words", "lyrics")

    # ---- virality ----------------------------------------------------------------------------
    @cached_property
    def track_tiers(self) -> DataFrame:
        """(track_no, virality_tier) of kept tracks; needs the stored video answers."""
        if self.video_search is None or self.video_responses is None:
            raise ValueError("virality tiers need video_search and video_responses")
        with_ids = enrich.attach_video_ids(self.kept.select("track_no", "primary_artist", "title", "video_id"),
                                           self.video_search)
        stats = enrich.latest_video_stats(enrich.parse_video_stats(self.video_responses))
        with_stats = enrich.attach_video_stats(with_ids, stats)
        return with_stats.select("track_no", bands.virality_tier("yt_view_count").alias("virality_tier"))

    @cached_property
    def dim_virality(self) -> DataFrame:
        firsts = self.track_tiers.groupBy("virality_tier").agg(F.min("track_no").alias("_first"))
        # One row per tier label: a handful of rows, so a global window is fine.
        return firsts.select(F.row_number().over(Window.orderBy("_first")).cast("int").alias("virality_id"),
                             "virality_tier")

    # ---- fact --------------------------------------------------------------------------------
    def fact_wide(self, with_virality: bool = False) -> DataFrame:
        """Fact rows plus attributes that are functions of the same kept row.

        Columns: fact_id, track_id, album_id, date_id, sound_id, main_artist_id, streams_1month,
        popularity, year, month, day, quarter, season, mood, explicit, n_tokens, rec_no
        (and virality_tier when asked for).
        """
        k = self.resolved
        out = k.select(
            F.col("track_no").alias("fact_id"), "track_id",
            F.when(F.col("id_album") != "", F.col("id_album")).alias("album_id"), "date_id",
            F.col("track_no").alias("sound_id"), "main_artist_id",
            numbers.safe_long("streams_1month").alias("streams_1month"), "popularity",
            F.when(F.col("date_id") == 0, 0).otherwise(F.col("y")).alias("year"),
            F.when(F.col("date_id") == 0, 0).otherwise(F.col("m")).alias("month"),
            F.when(F.col("date_id") == 0, 0).otherwise(F.col("d")).alias("day"),
            F.when(F.col("date_id") == 0, 0).otherwise(dates.quarter("m")).alias("quarter"),
            F.when(F.col("date_id") == 0, "Unknown").otherwise(dates.season("m")).alias("season"),
            F.col("mood_tag").alias("mood"), F.coalesce("explicit", F.lit(False)).alias("explicit"),
            numbers.safe_double("n_tokens").alias("n_tokens"), "rec_no", "track_no")
        if with_virality:
            out = out.join(self.track_tiers, "track_no", "left")
        return out.drop("track_no")

    @cached_property
    def fact_streams(self) -> DataFrame:
        return self.fact_wide(with_virality=True).select(
            "fact_id", "track_id", "album_id", "date_id", "sound_id", "main_artist_id", "virality_tier",
            "streams_1month", "popularity")

    def tables(self) -> dict[str, DataFrame]:
        """The eight warehouse tables by name (the fact needs the video answers)."""
        return {
            "dim_time": self.dim_time, "dim_artist": self.dim_artist_full.drop("name_key"),
            "dim_album": self.dim_album, "dim_sound": self.dim_sound, "dim_track": self.dim_track_full,
            "bridge_track_artist": self.bridge, "dim_virality": self.dim_virality, "fact_streams": self.fact_streams,
        }


# Primary and foreign keys checked on a built star.
PRIMARY_KEYS = {
    "dim_time": ["date_id"], "dim_artist": ["artist_id"], "dim_album": ["album_id"], "dim_sound": ["sound_id"],
    "dim_track": ["track_id"], "dim_virality": ["virality_id"], "bridge_track_artist": ["track_id", "artist_id"],
    "fact_streams": ["fact_id"],
}
FOREIGN_KEYS = [
    ("fact_streams", "date_id", "dim_time", "date_id"),
    ("fact_streams", "album_id", "dim_album", "album_id"),
    ("fact_streams", "main_artist_id", "dim_artist", "artist_id"),
    ("bridge_track_artist", "track_id", "fact_streams", "track_id"),
    ("bridge_track_artist", "artist_id", "dim_artist", "artist_id"),
]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key violation: duplicate or NULL primary keys, orphan foreign keys.

    Columns: table_name, check, column, value, n.  Each table's keys are checked by one
    aggregation (duplicates and NULL keys together); each reference by one anti-join.  NULL
    foreign keys are not orphans.
    """
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
        per_key = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.filter((F.col("n") > 1) | any_null)
        parts.append(bad.select(
            F.lit(name).alias("table_name"),
            F.when(any_null, F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("check"),
            F.lit(",".join(keys)).alias("column"),
            F.when(~any_null, F.concat_ws(",", *[F.col(k).cast("string") for k in keys])).alias("value"), "n"))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        c = tables[child].select(F.col(ccol).alias("_v")).filter(F.col("_v").isNotNull())
        p = tables[parent].select(F.col(pcol).alias("_v"))
        orphans = (c.join(p, "_v", "left_anti").groupBy("_v").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.lit(child).alias("table_name"), F.lit("orphan").alias("check"), F.lit(ccol).alias("column"),
                           F.col("_v").cast("string").alias("value"), "n"))
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_no_violations(tables: dict[str, DataFrame]) -> None:
    """Fail when the star has any duplicate or NULL key or orphan reference."""
    bad = check_constraints(tables).limit(5).collect()
    if bad:
        raise ValueError(f"star key violations: {[r.asDict() for r in bad]}")
