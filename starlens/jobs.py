"""Runnable jobs: each takes ``(spark, data_dir)``, reads the raw tables of that folder and
returns the job's result as a DataFrame.

Jobs that must also write (staged tables, warehouse tables, exports) write
under a fresh run folder inside the session's ``spark.checkpoint.dir``.  The
star built from a folder's raw tables is materialised once per process and
reused by every report over the same, unchanged inputs, as a warehouse is
built once and queried many times.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import bands, dates, numbers, text
from starlens.operators import cluster, enrich, impute, lyrics, masters, neighbours, profile, quarantine, relational, sampling, staging
from starlens.plans import careers, correlations, cube, network, predictions, refresh, reports, star, stored
from starlens.plans.star import StarBuilder
from starlens.session import pin, work_dir
from starlens.sources import files, warehouse
from starlens.sources.tables import AUDIO_FEATURES, TRACK_DOUBLES, RawTables
from starlens.streaming import ingest

log = logging.getLogger(__name__)

_STARS: dict[tuple, StarBuilder] = {}


def _stamp(spark: SparkSession, path: str):
    try:
        fs, p = ingest._fs(spark, path)
        st = fs.getFileStatus(p)
        return (st.getModificationTime(), st.getLen())
    except Exception:
        return None


def star_builder(spark: SparkSession, data_dir: str, with_video: bool = True) -> StarBuilder:
    """The star of a data folder, reused while its raw inputs are unchanged."""
    names = ["tracks_raw", "artists_raw", "video_search", "video_responses"]
    stamps = tuple(_stamp(spark, os.path.join(data_dir, f"{n}.parquet")) for n in names)
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), stamps)
    if key not in _STARS:
        raw = RawTables(spark, data_dir)
        _STARS[key] = StarBuilder(raw.tracks_raw, raw.artists_raw, raw.video_search, raw.video_responses)
    return _STARS[key]


def _raw(spark, data_dir) -> RawTables:
    return RawTables(spark, data_dir)


def _fact(spark, data_dir, with_virality=False):
    s = star_builder(spark, data_dir)
    return s, s.fact_wide(with_virality=with_virality)


# ---- staging -----------------------------------------------------------------------------------
def ingest_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw track records typed and staged in file order; junk numeric text is counted and logged."""
    raw = _raw(spark, data_dir).tracks_raw
    staging.log_junk_counts(raw)
    staged = staging.stage_tracks(raw)
    out = os.path.join(work_dir(spark, "staged_tracks"), "tracks")
    staged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("rec_no", "id", "id_artist", "title", "primary_artist", "year", "month",
                                          "day", "disc_number", "track_number", "swear_it", "swear_en",
                                          "streams_1month")


def quarantine_tracks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Track records with lost or impossible values, written apart from the clean ones; one row per faulty field.

    ``folder`` gets the tables ``faulty`` (records with their ``problems``) and ``clean`` (records ready to load).
    """
    folder = folder or work_dir(spark, "quarantine")
    checked = _raw(spark, data_dir).tracks_raw.withColumn("problems", quarantine.track_faults())
    parts = relational.conditional_split(checked, [("faulty", F.size("problems") > 0)], "clean")
    parts["clean"].drop("problems").write.mode("overwrite").parquet(os.path.join(folder, "clean"))
    parts["faulty"].write.mode("overwrite").parquet(os.path.join(folder, "faulty"))
    found = spark.read.parquet(os.path.join(folder, "faulty")).select("rec_no", F.inline("problems"))
    log.info("records per problem: %s", {r[0]: r[1] for r in found.groupBy("problem").agg(F.count_distinct("rec_no")).collect()})
    return found


def ingest_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw artist records trimmed and staged as text, coordinates also as doubles."""
    staged = staging.stage_artists(_raw(spark, data_dir).artists_raw)
    out = os.path.join(work_dir(spark, "staged_artists"), "artists")
    staged.write.mode("overwrite").parquet(out)
    s = spark.read.parquet(out)
    return s.select("line_no", "id_author", "name", "gender", "birth_date", "country", "region", "province",
                    F.col("latitude_value").alias("latitude"), F.col("longitude_value").alias("longitude"))


def _with_album_ids(tracks: DataFrame) -> DataFrame:
    """Number albums by their first track."""
    from starlens.operators.ordering import first_seen_ids
    albums = first_seen_ids(tracks, "album_name", "rec_no", "_album_no")
    return albums.withColumn("album_id", F.format_string("AL%06d", F.col("_album_no"))).drop("_album_no")


def dedupe_and_number_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record per exact title and primary artist, gap-free track ids, first-seen album ids."""
    kept = star_builder(spark, data_dir).kept
    out = _with_album_ids(kept.select("rec_no", "track_id", F.col("id").alias("original_id"), "title", "primary_artist",
                                      "album_name"))
    path = os.path.join(work_dir(spark, "dedupe"), "tracks")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- star ------------------------------------------------------------------------------------------
def _write_star(spark: SparkSession, s: StarBuilder, name: str) -> dict[str, DataFrame]:
    """Write the eight tables into a fresh run folder, then check keys on the written copies
    (cheap scans), failing the job on any duplicate or NULL key or orphan reference."""
    # Planning the tables materialises the shared pinned inputs once, here, before the writes.
    written = _write_parquet_tables(spark, s.tables(), work_dir(spark, name))
    star.assert_no_violations(written)
    return written


def _each_table(tables: dict[str, DataFrame], work: Callable[[str, DataFrame], object]) -> dict[str, object]:
    """Run ``work`` on every table as concurrent Spark jobs (they are independent), so small tables
    do not leave the cluster idle one after another; results keep the tables' order."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(tables, pool.map(lambda item: work(*item), tables.items())))


def _write_parquet_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table as Parquet under ``root`` and return the written copies."""
    def write(t: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(root, t))
        return spark.read.parquet(os.path.join(root, t))

    return _each_table(tables, write)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole star build, checked for key violations and written; one row per table with its rows."""
    written = _write_star(spark, star_builder(spark, data_dir), "warehouse")
    rows = list(_each_table(written, lambda t, df: df.count()).items())
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist dimension: records numbered by line, later records owning repeated ids and names,
    featured names without a record appended."""
    return star_builder(spark, data_dir).dim_artist


def bridge_track_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit of every kept track: main artist and each featured artist."""
    return star_builder(spark, data_dir).bridge


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the tracks' partial dates with the unknown-date sentinel."""
    return star_builder(spark, data_dir).dim_time


def dim_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album dimension from the first kept track of each album id."""
    return star_builder(spark, data_dir).dim_album


def dim_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sound row per kept track: eight features (NULL as 0.0) and mood."""
    return star_builder(spark, data_dir).dim_sound


def dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track dimension with cleaned lyrics, parsed counts and rendered word lists."""
    return star_builder(spark, data_dir).dim_track


def dim_virality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Virality tiers numbered by first appearance among kept tracks."""
    return star_builder(spark, data_dir).dim_virality


def fact_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table; the star is checked (duplicate or NULL keys fail the job) and written first."""
    written = _write_star(spark, star_builder(spark, data_dir), "fact_streams")
    return written["fact_streams"]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the built star: duplicate or NULL keys and orphan references."""
    return star.check_constraints(star_builder(spark, data_dir).tables())


def sample_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 30% fact sample with exactly the dimension and bridge rows it references, written and
    checked for orphans; one row per table with its rows."""
    s = star_builder(spark, data_dir)
    sample = sampling.sample_warehouse(s.tables(), 30.0, 42)
    written = _write_parquet_tables(spark, sample, work_dir(spark, "sample"))
    star.assert_no_violations(written)
    return spark.createDataFrame(list(_each_table(written, lambda t, df: df.count()).items()),
                                 "table_name string, rows bigint")


def role_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows with display key and role weight."""
    b = star_builder(spark, data_dir).bridge
    return b.select("track_id", "artist_id", bands.bridge_key("track_id", "artist_id").alias("bridge_key"), "role",
                    bands.role_weight("role").alias("weight"))


def track_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulgarity, lyrical density, vocabulary, sentence flow and duration bands of each kept track."""
    t = star_builder(spark, data_dir).dim_track_full
    return t.select("track_id", bands.vulgarity_band("swear_it").alias("vulgarity_it"),
                    bands.vulgarity_band("swear_en").alias("vulgarity_en"),
                    bands.lyrical_density("n_tokens").alias("lyrical_density"),
                    bands.vocabulary_band("char_per_tok").alias("vocabulary"),
                    bands.sentence_flow("avg_token_per_clause").alias("sentence_flow"),
                    bands.duration_band("duration_ms").alias("duration_band"))


def geo_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of each artist's four place levels, gaps filled from the nearest known level."""
    a = star_builder(spark, data_dir).dim_artist_full
    c, r, p, b = bands.geo_labels("country", "region", "province", "birth_place")
    return a.select("artist_id", c.alias("country_label"), r.alias("region_label"), p.alias("province_label"),
                    b.alias("place_label"))


def track_album_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept track's date key beside its album's release date, and whether their years agree."""
    s = star_builder(spark, data_dir)
    k = s.kept.select("track_id", "date_id", "y", F.when(F.col("id_album") != "", F.col("id_album")).alias("_alb"))
    al = s.dim_album.select(F.col("album_id").alias("_alb"), "release_date")
    j = k.join(al, "_alb", "left")
    known = (F.col("date_id") != 0) & F.col("release_date").isNotNull()
    return j.select("track_id", "date_id", "release_date",
                    F.when(known, F.col("y") == F.year("release_date")).alias("agrees"))


def strict_artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main artist names attached to facts; any referenced artist missing fails the job."""
    from starlens.operators.joins import lookup_strict
    s, f = _fact(spark, data_dir)
    facts = f.filter(F.col("main_artist_id").isNotNull()).select("fact_id", "main_artist_id")
    names = s.dim_artist.select(F.col("artist_id").alias("main_artist_id"), F.col("name").alias("main_artist_name"))
    return lookup_strict(facts, names, "main_artist_id", ["main_artist_name"])


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose album or main artist has no dimension row."""
    from starlens.operators.joins import lookup_redirect
    s, f = _fact(spark, data_dir)
    _, no_album = lookup_redirect(f.filter(F.col("album_id").isNotNull()), s.dim_album.select("album_id"), "album_id")
    artists = s.dim_artist.select(F.col("artist_id").alias("main_artist_id"))
    _, no_artist = lookup_redirect(f.filter(F.col("main_artist_id").isNotNull()), artists, "main_artist_id")
    a = no_album.select("fact_id", F.lit("album_id").alias("key_column"), F.col("album_id").cast("string").alias("value"))
    b = no_artist.select("fact_id", F.lit("main_artist_id").alias("key_column"),
                         F.col("main_artist_id").cast("string").alias("value"))
    return a.unionByName(b)


# ---- reports -----------------------------------------------------------------------------------
def region_mood_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's streams in a mood against those of all other regions in that mood."""
    s, f = _fact(spark, data_dir)
    return reports.region_mood_ratio(f, s.dim_artist_full)


def season_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist region, summer versus winter streams and track counts."""
    s, f = _fact(spark, data_dir)
    return reports.season_ratio(f, s.dim_artist_full)


def songs_per_artist_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs credited to each artist per year, main and featured credits both counted."""
    s, f = _fact(spark, data_dir)
    return reports.songs_per_artist_year(f, s.bridge, s.dim_artist_full)


def debut_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean streams of artists' earliest dated tracks, one value."""
    _, f = _fact(spark, data_dir)
    return reports.debut_baseline(f)


def trending_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each main artist's tracks trending above mean plus one deviation, net of flops."""
    s, f = _fact(spark, data_dir)
    return reports.trending_main(f, s.dim_artist_full)


def trending_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and flop flags of tracks summed per featured artist."""
    s, f = _fact(spark, data_dir)
    return reports.trending_featured(f, s.bridge, s.dim_artist_full)


def virality_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean streams and distinct tracks by virality tier and explicit flag."""
    _, f = _fact(spark, data_dir, with_virality=True)
    return reports.virality_explicit(f)


def collaboration_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much featured tracks out-stream solo tracks per mood and artist strength."""
    s, f = _fact(spark, data_dir)
    return reports.collaboration_lift(f, s.bridge)


def artist_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last dated track per main artist, years active and streams, for a career timeline."""
    s, f = _fact(spark, data_dir)
    return careers.artist_career_span(f, s.dim_artist_full)


def mood_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of mood changes between consecutive dated tracks of the same main artist."""
    _, f = _fact(spark, data_dir)
    return careers.mood_transition(f)


def regional_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main-artist region, featured collaborators from other known regions."""
    s, f = _fact(spark, data_dir)
    return careers.regional_reach(f, s.bridge, s.dim_artist_full)


def emerging_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists' streams per track in their latest year against earlier years, with their viral tracks."""
    s, f = _fact(spark, data_dir, with_virality=True)
    return careers.emerging_artists(f, s.dim_artist)


def lyrics_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences, words, word length and swear words of every raw track, counted in its lyrics."""
    return lyrics.lyrics_statistics(_raw(spark, data_dir).tracks_raw)


LYRIC_TRAITS = ["n_sentences", "n_tokens", "char_per_tok", "avg_token_per_clause", "swear_it", "swear_en"]
ENGAGEMENT = ["streams_1month", "popularity", "yt_view_count", "yt_like_count", "yt_comment_count"]


def engagement_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyric traits and engagement of every kept track; what is not known is NULL, never 0."""
    s = star_builder(spark, data_dir)
    tracks = s.kept.select("track_no", "primary_artist", "title", "video_id", *[F.col(c) for c in LYRIC_TRAITS[:4]], "popularity",
                           *[numbers.known_long(c).alias(c) for c in ("swear_it", "swear_en", "streams_1month")])
    with_ids = enrich.attach_video_ids(tracks, s.video_search)
    stats = enrich.latest_video_stats(enrich.parse_video_stats(s.video_responses, absent=None))
    return enrich.attach_video_stats(with_ids, stats).select("track_no", *LYRIC_TRAITS, *ENGAGEMENT)


def lyrics_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each trait of the lyrics with each measure of engagement."""
    found = correlations.rank_correlations(engagement_values(spark, data_dir), LYRIC_TRAITS, ENGAGEMENT)
    return found.toDF("trait", "engagement", "tracks", "correlation")


def collaboration_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who makes music with whom: each artist's partners, connected circle and influence."""
    return network.collaboration_network(star_builder(spark, data_dir).bridge)


def top_artists_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten primary artists with the highest mean streams per counted track."""
    return reports.top_artists_by_mean(staging.stage_tracks(_raw(spark, data_dir).tracks_raw), 10)


def artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist record with an id, with its track count and total streams."""
    raw = _raw(spark, data_dir)
    return reports.artist_totals(raw.artists_raw, staging.stage_tracks(raw.tracks_raw))


def _write_reports(outs: dict[str, DataFrame], folder: str, dialect: str = "semicolon") -> list[tuple[str, int]]:
    """Write each report to a file of its own and return its number of rows."""
    def write(name: str, df: DataFrame) -> int:
        report = pin(df)
        files.sink_report(report, os.path.join(folder, f"{name}.csv"), dialect, order_by=report.columns)
        return report.count()

    return list(_each_table(outs, write).items())


def warehouse_reports(spark: SparkSession, data_dir: str, location: str | None = None, folder: str | None = None) -> DataFrame:
    """The seven reports written from the stored warehouse at ``location`` alone; one row per report with its rows.

    Without a location a warehouse is built from the raw tables and loaded first.
    """
    if location is None:
        location = work_dir(spark, "warehouse_db")
        load_warehouse(spark, data_dir, location)
    written = _write_reports(stored.stored_reports(spark, location), folder or work_dir(spark, "reports"))
    return spark.createDataFrame(written, "report string, rows bigint")


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two reports written as delimited files in both dialects with decimal commas; one row per
    file with the report's rows."""
    root = work_dir(spark, "reports")
    todo = [("region_mood_ratio", region_mood_ratio(spark, data_dir), "semicolon", ["mood", "region"]),
            ("season_ratio", season_ratio(spark, data_dir), "comma_quoted", ["region"])]
    rows = []
    for name, df, dialect, order in todo:
        path, report = os.path.join(root, f"{name}.csv"), pin(df)
        files.sink_report(report, path, dialect, order_by=order)
        rows.append((path, report.count()))
    return spark.createDataFrame(rows, "path string, rows bigint")


# ---- cube ----------------------------------------------------------------------------------------
def cube_measures(spark: SparkSession, data_dir: str,
                  attributes: Sequence[str] = ("dim_time.year", "dim_sound.mood", "dim_artist.country")) -> DataFrame:
    """Cells of the crossed ``attributes`` (see ``cube.CUBE_ATTRIBUTES``) with streams, facts, max popularity, credits and
    distinct nationalities."""
    s, f = _fact(spark, data_dir, with_virality="dim_virality.virality_tier" in attributes)
    return cube.cube_measures(f, s.bridge, s.dim_artist_full, attributes, s.dim_album)


def drill_through(spark: SparkSession, data_dir: str, keep: Mapping[str, Sequence] | None = None,
                  leave_out: Mapping[str, Sequence] | None = None) -> DataFrame:
    """The tracks behind a cube figure, chosen by members to keep or to leave out; by default all of known summers."""
    if keep is None and leave_out is None:
        keep, leave_out = {"dim_time.season": ["Summer"]}, {"dim_time.year": [0]}
    return cube.drill_through(star_builder(spark, data_dir).tables(), keep, leave_out)


def cube_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream totals at every level of the time and artist-place hierarchies."""
    s, f = _fact(spark, data_dir)
    return cube.cube_rollup(f, s.dim_artist_full)


def cube_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams per credited artist and role through the bridge."""
    s, f = _fact(spark, data_dir)
    return cube.cube_many_to_many(f, s.bridge)


def top_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the mood with the most streams per track."""
    _, f = _fact(spark, data_dir)
    return cube.top_mood(f)


def avg_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mood, mean token count over distinct tracks with a fact."""
    _, f = _fact(spark, data_dir)
    return cube.avg_words(f)


def monthly_geo_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams by month of year and main artist's country, with its regions beneath it."""
    s, f = _fact(spark, data_dir)
    return cube.monthly_geo_streams(f, s.dim_artist_full)


def weighted_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role-weighted streams per artist and year with the artist's share of the year."""
    s, f = _fact(spark, data_dir)
    return cube.weighted_year_share(f, s.bridge)


def mood_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of streams per mood, stepping over years without tracks."""
    s, f = _fact(spark, data_dir)
    return cube.mood_yoy(f, s.dim_time)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's tables in one long frame (table_name, label, sublabel, value)."""
    s, f = _fact(spark, data_dir)
    return cube.dashboard_long(cube.dashboard_tables(f, s.dim_track, s.dim_artist_full, s.kept))


# ---- profiling -----------------------------------------------------------------------------------
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every double column of the raw tracks."""
    return profile.describe_numeric(_raw(spark, data_dir).tracks_raw, TRACK_DOUBLES + AUDIO_FEATURES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, NULLs and distinct values of every column of raw tracks and artists."""
    raw = _raw(spark, data_dir)
    out = profile.column_profile(raw.tracks_raw, "tracks_raw").unionByName(
        profile.column_profile(raw.artists_raw, "artists_raw"))
    return out.drop("_ord")


def missingness_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column per block of 1,000 raw track rows in file order."""
    return profile.missingness_map(_raw(spark, data_dir).tracks_raw, "rec_no", 1000)


def value_counts(spark: SparkSession, data_dir: str, column: str = "language") -> DataFrame:
    """Frequency of each value of a column of the raw tracks (default: language)."""
    return profile.value_counts(_raw(spark, data_dir).tracks_raw, column)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw track rows whose id, or whose title and primary artist, occur more than once."""
    return profile.duplicate_rows(_raw(spark, data_dir).tracks_raw,
                                  {"id": ["id"], "title_primary_artist": ["title", "primary_artist"]},
                                  "rec_no", ["id", "title", "primary_artist"])


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids with several titles, album ids with several names or artists."""
    return profile.key_conflicts(_raw(spark, data_dir).tracks_raw,
                                 {"id->title": ("id", "title"), "id_album->album_name": ("id_album", "album_name"),
                                  "id_album->id_artist": ("id_album", "id_artist")})


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every primary artist has a value of each audio feature."""
    return profile.group_coverage(_raw(spark, data_dir).tracks_raw, "primary_artist", AUDIO_FEATURES)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist records by gender and nationality, zero-filled."""
    return profile.crosstab(_raw(spark, data_dir).artists_raw, "gender", "nationality")


def age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in 2025 of artists by gender: mean, median, count."""
    return profile.age_stats(_raw(spark, data_dir).artists_raw)


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist records lacking birth or place fields, with the fields they lack."""
    return enrich.missing_fields(_raw(spark, data_dir).artists_raw)


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks and approximate stream quantiles per primary artist, in bounded memory.

    The distinct count is exact: Spark plans it as a distinct of (artist, id) pairs, shuffled on
    both columns, then a count per artist with partial aggregation, so a hot artist is spread over
    many tasks.  A HyperLogLog sketch would have a statistical error only, which can exceed 5%
    for an artist with a few tracks.  The quantiles use a bounded sketch per artist with a rank
    error of at most 1/10000 of the artist's rows.
    """
    t = _raw(spark, data_dir).tracks_raw.filter(F.col("primary_artist").isNotNull())
    # In one aggregation with the distinct count, Spark would build and move a sketch for each (artist, id).
    tracks = t.groupBy("primary_artist").agg(F.count_distinct("id").alias("approx_tracks"))
    sketches = t.groupBy("primary_artist").agg(
        F.percentile_approx(numbers.safe_long("streams_1month"), [0.5, 0.9], 10000).alias("_p"))
    return tracks.join(sketches, "primary_artist").select("primary_artist", "approx_tracks", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw artist name of tracks and artist records with its matching key."""
    raw = _raw(spark, data_dir)
    names = (raw.artists_raw.select(F.col("name").alias("raw_name"))
             .unionByName(raw.tracks_raw.select(F.col("primary_artist").alias("raw_name")))
             .unionByName(raw.tracks_raw.select(F.explode(text.split_names("featured_artists")).alias("raw_name")))
             .filter(F.col("raw_name").isNotNull()).distinct())
    return text.name_keys(names, "raw_name", "name_key")


def clean_partial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw release and birth date texts with the date they read as."""
    raw = _raw(spark, data_dir)
    texts = (raw.tracks_raw.select(F.col("album_release_date").alias("raw"))
             .unionByName(raw.artists_raw.select(F.col("birth_date").alias("raw")))
             .filter(F.col("raw").isNotNull()).distinct())
    return texts.select("raw", dates.clean_date("raw").alias("clean"))


def featured_names_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited names whose key matches no artist record, with first spelling and credit count."""
    raw = _raw(spark, data_dir)
    primary = raw.tracks_raw.select("rec_no", F.lit(-1).alias("pos"), F.trim("primary_artist").alias("nm"))
    feats = raw.tracks_raw.select("rec_no", F.posexplode(text.split_names("featured_artists")).alias("pos", "nm"))
    names = primary.unionByName(feats).filter(F.col("nm").isNotNull() & (F.col("nm") != ""))
    keyed = text.name_keys(names, "nm", "name_key")
    records = text.name_keys(raw.artists_raw.select("name").filter(F.col("name").isNotNull()).distinct(), "name")
    unmatched = keyed.join(records.select("name_key").filter(F.col("name_key").isNotNull()).distinct(),
                           "name_key", "left_anti")
    g = unmatched.groupBy("name_key").agg(F.min(F.struct("rec_no", "pos", "nm")).alias("_f"),
                                          F.count(F.lit(1)).alias("credits"))
    return g.select("name_key", F.col("_f.nm").alias("first_spelling"), "credits")


# ---- enrichment ----------------------------------------------------------------------------------
def attach_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top search hit for tracks lacking a video id; existing ids stay; the updated set is written.

    A rerun over the written output looks nothing up again: rows that have an id are skipped.
    """
    raw = _raw(spark, data_dir)
    out = enrich.attach_video_ids(raw.tracks_raw, raw.video_search)
    path = os.path.join(work_dir(spark, "video_ids"), "tracks")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("rec_no", "video_id", "from_search")


def parse_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics responses flattened to one typed row per returned video."""
    return enrich.parse_video_stats(_raw(spark, data_dir).video_responses).drop("pos")


def attach_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest statistics of each track's video, with coverage logged."""
    raw = _raw(spark, data_dir)
    ids = enrich.attach_video_ids(raw.tracks_raw.select("rec_no", "primary_artist", "title", "video_id"),
                                  raw.video_search)
    latest = enrich.latest_video_stats(enrich.parse_video_stats(raw.video_responses))
    out = enrich.attach_video_stats(ids, latest)
    cov = out.groupBy("has_stats").count().collect()
    log.info("tracks with statistics: %s", {r["has_stats"]: r["count"] for r in cov})
    return out.select("rec_no", "video_id", "yt_view_count", "yt_like_count", "yt_comment_count", "yt_duration",
                      "yt_definition", "yt_published_at", "has_stats")


def virality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's video popularity tier from its view count."""
    stats = attach_video_stats(spark, data_dir)
    return stats.select("rec_no", "yt_view_count", bands.virality_tier("yt_view_count").alias("virality_tier"))


def video_ids_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video ids lacking statistics, in batches of fifty."""
    raw = _raw(spark, data_dir)
    ids = enrich.attach_video_ids(raw.tracks_raw.select("rec_no", "primary_artist", "title", "video_id"),
                                  raw.video_search)
    return enrich.video_ids_to_fetch(ids, raw.video_responses, 50)


def latest_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics batches read as a stream and upserted by video id, newest fetch winning."""
    from starlens.sources.tables import VIDEO_RESPONSES
    stream = ingest.stream_table(spark, data_dir, "video_responses", VIDEO_RESPONSES)
    root = work_dir(spark, "latest_video_stats")
    result = ingest.latest_stats_stream(stream, root)
    ingest.latest_stats_stream(ingest.stream_table(spark, data_dir, "video_responses", VIDEO_RESPONSES), root)
    return result().select("video_id", "fetched_at", "view_count", "like_count", "comment_count")


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best stored registry candidate per searched name, preferring Italian persons."""
    return enrich.best_candidate(_raw(spark, data_dir).artist_candidates)


def parse_artist_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date and birth area of stored registry lookups."""
    return enrich.parse_artist_info(_raw(spark, data_dir).artist_lookup)


def resolve_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, region and country of every birth area, walking part-of links."""
    raw = _raw(spark, data_dir)
    starts = raw.artist_lookup.select(F.col("begin_area.id").alias("area_id"))
    return enrich.resolve_hierarchy(starts, raw.area_links)


def merge_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete artist records overwritten with every non-NULL fetched value."""
    raw = _raw(spark, data_dir)
    fetched = enrich.fetched_places(raw.artists_raw, raw.artist_candidates, raw.artist_lookup, raw.area_links)
    out = enrich.merge_enrichment(raw.artists_raw, fetched)
    return out.select("line_no", "birth_date", "birth_place", "province", "region", "country", "nationality",
                      "updated")


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist place fields patched from the manual override list."""
    raw = _raw(spark, data_dir)
    out = enrich.apply_overrides(raw.artists_raw, raw.place_overrides)
    return out.select("line_no", "birth_place", "province", "region", "country", "nationality", "overridden")


def merge_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per artist from all records that share a source id or a name."""
    return masters.merge_artist_records(_raw(spark, data_dir).artists_raw)


def _repaired(spark, data_dir):
    raw = _raw(spark, data_dir)
    return enrich.repair_artist_places(raw.artists_raw, raw.artist_candidates, raw.artist_lookup, raw.area_links,
                                       raw.place_overrides)


def repair_artist_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole artist repair run; incomplete records are logged and the repaired records written."""
    raw = _raw(spark, data_dir)
    n_incomplete = enrich.missing_fields(raw.artists_raw).count()
    log.info("incomplete artist records: %d", n_incomplete)
    path = os.path.join(work_dir(spark, "repaired_artists"), "artists")
    _repaired(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_no", "name", "birth_date", "birth_place", "province", "region",
                                           "country", "nationality")


def impute_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing audio features filled with the primary artist's mean; filled cells counted."""
    t = _raw(spark, data_dir).tracks_raw
    impute.filled_per_feature(t, "primary_artist")
    return impute.impute_group_mean(t, "primary_artist").select("rec_no", *AUDIO_FEATURES, "filled")


# ---- clustering ----------------------------------------------------------------------------------
def _scaled(spark, data_dir):
    return cluster.minmax_scale(_raw(spark, data_dir).tracks_raw, "rec_no")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features scaled to [0, 1] over complete tracks."""
    return _scaled(spark, data_dir)


def _clusters(spark, data_dir):
    scaled = _scaled(spark, data_dir).cache()
    pred, _ = cluster.cluster_moods(scaled, "rec_no", 6, seeds=range(42, 46))
    return scaled, pred


def cluster_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six sound clusters, numbered by centroid; sizes and sum of squares logged."""
    return _clusters(spark, data_dir)[1]


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the six sound clusters."""
    scaled, pred = _clusters(spark, data_dir)
    return spark.createDataFrame([(cluster.silhouette(scaled, pred, "rec_no"),)], "silhouette double")


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squares and silhouette for k = 2..20, with the elbow marked."""
    return cluster.choose_k(_scaled(spark, data_dir).cache(), "rec_no")


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features projected on their first two principal components."""
    return cluster.pca_project(_scaled(spark, data_dir), "rec_no")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean scaled features of each sound cluster."""
    scaled, pred = _clusters(spark, data_dir)
    return cluster.cluster_profile(scaled, pred, "rec_no")


def label_clusters(spark: SparkSession, data_dir: str, labels: dict[int, str] | None = None) -> DataFrame:
    """Every track with the mood name that ``labels`` gives its cluster (NULL when incomplete).

    What a cluster sounds like is for its reader to say; without ``labels`` the names are the cluster numbers."""
    _, pred = _clusters(spark, data_dir)
    return cluster.label_clusters(_raw(spark, data_dir).tracks_raw, pred, "rec_no", labels or cluster.numbered_labels(6))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every track with all audio features, the ten tracks that sound most like it."""
    heard = star_builder(spark, data_dir).kept.where(" AND ".join(f"NOT isnan({f})" for f in AUDIO_FEATURES))
    scaled = pin(cluster.minmax_scale(heard, "track_id"))
    return neighbours.nearest_neighbours(scaled, "track_id", AUDIO_FEATURES)


def classify_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mood that each track's sound speaks for, learned from curated tags; every fifth track is held out to measure it."""
    heard = star_builder(spark, data_dir).kept.where(" AND ".join(f"NOT isnan({f})" for f in AUDIO_FEATURES))
    tag = F.when(F.trim("mood_tag") != "", F.col("mood_tag"))
    tags = heard.select("track_id", tag.alias("mood_tag"), (tag.isNotNull() & (F.col("track_no") % 5 == 0)).alias("held_out"))
    scaled = pin(cluster.minmax_scale(heard, "track_id").join(tags, "track_id"))
    found = pin(predictions.classify(scaled, AUDIO_FEATURES, "mood_tag", ~F.col("held_out")).select(
        "track_id", "mood_tag", "held_out", F.col("predicted").alias("mood")))
    right = found.where("held_out").agg(F.avg(F.col("mood").eqNullSafe(F.col("mood_tag")).cast("int"))).first()[0]
    log.info("share of held-out tracks named right: %s", right)
    return found


def forecast_streams(spark: SparkSession, data_dir: str, new_days: int = 30) -> DataFrame:
    """First-month streams to expect of the tracks scraped in the last ``new_days`` days, learned from all earlier ones."""
    s = star_builder(spark, data_dir)
    streams = F.when(F.col("streams_1month").try_cast(numbers.EXACT) >= 0, numbers.known_long("streams_1month"))
    attributes = ["popularity", "duration_ms", "n_tokens", "explicit", "y", "m", "n_featured", *AUDIO_FEATURES]
    tracks = s.kept.withColumn("n_featured", F.size(text.split_names("featured_artists"))).select(
        "track_no", "track_id", F.unix_micros("scraped_at").alias("scraped"), streams.alias("streams"), *attributes)
    tracks = tracks.join(s.main_artist, "track_no")
    latest = s.tracks_raw.agg(F.unix_micros(F.max("scraped_at"))).first()[0] or 0
    earlier = F.col("scraped") < latest - new_days * 86_400_000_000
    found = pin(predictions.forecast(tracks, "main_artist_id", attributes, "streams", earlier).select(
        "track_id", "streams", "forecast"))
    error = found.agg(F.avg(F.abs(F.log1p("streams") - F.log1p("forecast")))).first()[0]
    log.info("mean error of ln(1 + streams) on new tracks: %s", error)
    return found


def percent_sample(spark: SparkSession, data_dir: str, percent: float = 30.0, seed: int = 42) -> DataFrame:
    """Seeded, layout-independent sample of raw track rows."""
    return sampling.percent_sample(_raw(spark, data_dir).tracks_raw, "rec_no", percent, seed).select("rec_no")


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tracks paired with statistics rows by position, renumbered, the old id kept."""
    from starlens.operators.joins import positional_join as pj
    s = star_builder(spark, data_dir)
    stats = enrich.parse_video_stats(_raw(spark, data_dir).video_responses)
    return pj(s.kept.select("rec_no", "track_id"), ["rec_no"], stats.select("batch_no", "pos", "video_id",
                                                                           "view_count"), ["batch_no", "pos"])


# ---- files and warehouse ----------------------------------------------------------------------------
def export_stage_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tracks with all raw fields written as JSON Lines (replacing an earlier output) and
    verified by reading them back."""
    from starlens.sources.tables import TRACKS_RAW
    built = star_builder(spark, data_dir)
    albums = _with_album_ids(built.kept.select("rec_no", "track_no", "title", "primary_artist", "album_name")).drop("album_name")
    kept = pin(built.records(albums).select(*TRACKS_RAW.fieldNames(), "track_id", "album_id"))
    path = os.path.join(work_dir(spark, "stage_json"), "tracks")
    files.sink_json(kept, path)
    back = files.scan_json(spark, path, kept.schema)
    if not relational.same_rows(back, kept):
        raise ValueError("JSON round trip changed rows")
    return spark.createDataFrame([(back.count(),)], "rows bigint")


def export_artists_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired artist records written as XML row elements and verified by reading them back."""
    from starlens.sources.tables import ARTISTS_RAW
    rep = _repaired(spark, data_dir).select(*ARTISTS_RAW.fieldNames())
    path = os.path.join(work_dir(spark, "artists_xml"), "artists")
    files.sink_xml(rep, path)
    back = files.scan_xml(spark, path, ARTISTS_RAW, empty_as_null=False)
    diff = back.exceptAll(rep).limit(1).count() + rep.exceptAll(back).limit(1).count()
    if diff:
        raise ValueError("XML round trip changed rows")
    return spark.createDataFrame([(back.count(),)], "rows bigint")


def export_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight warehouse tables written as header CSV staging files; rows counted back."""
    tables = star_builder(spark, data_dir).tables()
    root = work_dir(spark, "staging_csv")

    def stage(t: str, df: DataFrame) -> int:
        files.sink_csv(df, os.path.join(root, t))
        return files.scan_csv(spark, os.path.join(root, t)).count()

    return spark.createDataFrame(list(_each_table(tables, stage).items()), "table_name string, rows bigint")


def load_warehouse(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Typed warehouse tables recreated and loaded parents first, then checked for key violations."""
    db = f"starlens_{uuid.uuid4().hex[:8]}"
    warehouse.create_warehouse(spark, db, location or work_dir(spark, "warehouse_db"))
    result = warehouse.bulk_load(spark, db, star_builder(spark, data_dir).tables())
    loaded = {t: spark.table(f"{db}.{t}") for t in warehouse.LOAD_ORDER}
    star.assert_no_violations(loaded)
    return spark.createDataFrame(result, "table_name string, rows bigint, skipped boolean")


def refresh_warehouse(spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3) -> DataFrame:
    """Merge track records into the stored warehouse batch by batch, as they were scraped; returns its fact table.

    ``location`` may hold the warehouse of an earlier run, which then goes on from there; without it a new one starts.
    """
    raw = _raw(spark, data_dir)
    stored = refresh.StoredWarehouse(spark, location or os.path.join(work_dir(spark, "stored"), "warehouse"), raw.artists_raw)
    for batch in refresh.split_by_order(raw.tracks_raw, "rec_no", batches):
        log.info("new tracks merged: %d", stored.merge(batch))
    return stored.facts()


def clone_and_truncate_sample_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty '_sample' copies of the warehouse tables; a second run empties them again."""
    db = f"starlens_{uuid.uuid4().hex[:8]}"
    warehouse.create_warehouse(spark, db, work_dir(spark, "warehouse_db"))
    warehouse.bulk_load(spark, db, star_builder(spark, data_dir).tables())
    warehouse.clone_empty(spark, db)
    made = warehouse.clone_empty(spark, db)
    rows = [(t.split(".")[-1], n, spark.table(t).count()) for t, n in made]
    return spark.createDataFrame(rows, "table_name string, columns int, rows bigint")


# ---- streaming -------------------------------------------------------------------------------------
def ingest_tracks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracks read as a stream, upserted by id keeping the smallest rec_no; run, then restarted
    from its checkpoint, which must leave the staged table unchanged."""
    from starlens.sources.tables import TRACKS_RAW
    root = work_dir(spark, "ingest_stream")
    result = ingest.ingest_tracks(ingest.stream_table(spark, data_dir, "tracks_raw", TRACKS_RAW), root)
    ingest.ingest_tracks(ingest.stream_table(spark, data_dir, "tracks_raw", TRACKS_RAW), root)
    return result()


def streams_by_scrape_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records, streams and distinct ids by scrape day from a restartable stream."""
    from starlens.sources.tables import TRACKS_RAW
    root = work_dir(spark, "scrape_days")
    result = ingest.daily_totals(ingest.stream_table(spark, data_dir, "tracks_raw", TRACKS_RAW), root)
    ingest.daily_totals(ingest.stream_table(spark, data_dir, "tracks_raw", TRACKS_RAW), root)
    return result()


# ---- whole run --------------------------------------------------------------------------------------
def build_and_report(spark: SparkSession, data_dir: str, labels: dict[int, str] | None = None) -> DataFrame:
    """Whole run: impute and cluster tracks, repair artists, build and load the star from them, and
    write the seven reports; one row per written output with its rows."""
    raw = _raw(spark, data_dir)
    root = work_dir(spark, "full_run")
    # The sound of a track is worked out apart from its long texts, which move only once, to be written with it.
    sound = raw.tracks_raw.select("rec_no", "primary_artist", *AUDIO_FEATURES)
    imputed = pin(impute.impute_group_mean(sound, "primary_artist").drop("filled", "primary_artist"), root, "sound")
    scaled = cluster.minmax_scale(imputed, "rec_no").cache()
    pred, _ = cluster.cluster_moods(scaled, "rec_no", 6, seeds=range(42, 46))
    moods = cluster.label_clusters(imputed, pred, "rec_no", labels or cluster.numbered_labels(6))
    # A track without a cluster has no mood: its earlier tag belongs to another vocabulary.
    heard = imputed.join(moods, "rec_no", "left").withColumnRenamed("mood", "mood_tag").hint("shuffle_hash")
    tracks = raw.tracks_raw.drop(*AUDIO_FEATURES, "mood_tag").join(heard, "rec_no", "left").select(*raw.tracks_raw.columns)
    tracks_path = os.path.join(root, "tracks")
    tracks.write.parquet(tracks_path)
    artists_path = os.path.join(root, "artists")
    enrich.repair_artist_places(raw.artists_raw, raw.artist_candidates, raw.artist_lookup, raw.area_links,
                                raw.place_overrides).write.parquet(artists_path)
    s = StarBuilder(spark.read.parquet(tracks_path), spark.read.parquet(artists_path), raw.video_search,
                    raw.video_responses, folder=os.path.join(root, "star"))
    db = f"starlens_{uuid.uuid4().hex[:8]}"
    warehouse.create_warehouse(spark, db, os.path.join(root, "db"))
    loaded = warehouse.bulk_load(spark, db, s.tables())
    fact = pin(s.fact_wide(with_virality=True), root, "facts")
    outs = stored.business_reports(fact, s.bridge, s.dim_artist_full)
    rows = [(f"table:{t}", n) for t, n, _ in loaded]
    rows += [(f"report:{name}", n) for name, n in _write_reports(outs, os.path.join(root, "reports"))]
    scaled.unpersist()
    return spark.createDataFrame(rows, "item string, rows bigint")
