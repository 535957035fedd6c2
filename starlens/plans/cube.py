"""Cube-style questions over the star: measures at their own grain, hierarchy rollups,
many-to-many slicing through the bridge, calculated members and year-over-year change.

Measure groups are aggregated separately and combined per cell, so the bridge
never multiplies fact measures.  Subtotals come from ``rollup`` / grouping sets
with ``grouping_id`` telling a subtotal from a NULL member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import bands


# Attributes a cell may be made of: name -> (source, column).  Sources: 'fact' (row attributes of
# the wide fact), 'artist' (the main artist's attributes), 'album', 'track'.
CUBE_ATTRIBUTES = {
    "dim_time.year": ("fact", "year"), "dim_time.quarter": ("fact", "quarter"), "dim_time.month": ("fact", "month"),
    "dim_time.day": ("fact", "day"), "dim_time.season": ("fact", "season"), "dim_sound.mood": ("fact", "mood"),
    "dim_track.explicit": ("fact", "explicit"), "dim_virality.virality_tier": ("fact", "virality_tier"),
    "dim_artist.country": ("artist", "country"), "dim_artist.region": ("artist", "region"),
    "dim_artist.province": ("artist", "province"), "dim_artist.birth_place": ("artist", "birth_place"),
    "dim_artist.gender": ("artist", "gender"), "dim_artist.nationality": ("artist", "nationality"),
    "dim_artist.name": ("artist", "name"), "dim_album.album_type": ("album", "album_type"),
}


def _with_attributes(fact: DataFrame, attributes: Sequence[str], artists: DataFrame,
                     albums: DataFrame | None = None, extra_artist=()) -> tuple[DataFrame, list[str]]:
    """Attach only the dimensions the attributes need; returns the frame and member column names."""
    sources = {CUBE_ATTRIBUTES[a][0] for a in attributes}
    f = fact
    names = []
    need_artist = "artist" in sources or extra_artist
    if need_artist:
        cols = sorted({CUBE_ATTRIBUTES[a][1] for a in attributes if CUBE_ATTRIBUTES[a][0] == "artist"}
                      | set(extra_artist))
        a = artists.select(F.col("artist_id").alias("_main"), *[F.col(c).alias(f"artist_{c}") for c in cols])
        f = f.join(a, f["main_artist_id"] == a["_main"], "left").drop("_main")
    if "album" in sources:
        if albums is None:
            raise ValueError("album attributes need the album dimension")
        al = albums.select(F.col("album_id").alias("_alb"), F.col("album_type").alias("album_album_type"))
        f = f.join(al, f["album_id"] == al["_alb"], "left").drop("_alb")
    for a in attributes:
        src, col = CUBE_ATTRIBUTES[a]
        names.append(col if src == "fact" else f"{src}_{col}")
    return f, names


def cube_measures(fact: DataFrame, bridge: DataFrame, artists: DataFrame, attributes: Sequence[str],
                  albums: DataFrame | None = None) -> DataFrame:
    """Non-empty cells of the crossed ``attributes`` with the cube's measures.

    streams (sum), facts (count) and max_popularity (max) from the fact; credits from the bridge,
    pre-counted per track so it adds once per fact; nationalities as the distinct non-NULL
    nationality of the facts' main artists.  ``cell`` is a JSON array of the members as text.
    """
    credits = bridge.groupBy("track_id").agg(F.count(F.lit(1)).alias("_credits"))
    f, members = _with_attributes(fact, attributes, artists, albums, extra_artist=("nationality",))
    f = f.join(credits, "track_id", "left")
    g = f.groupBy(*members).agg(
        F.sum("streams_1month").cast("bigint").alias("streams"), F.count(F.lit(1)).alias("facts"),
        F.max("popularity").alias("max_popularity"),
        F.coalesce(F.sum("_credits"), F.lit(0)).cast("bigint").alias("credits"),
        F.count_distinct("artist_nationality").alias("nationalities"))
    cell = F.to_json(F.array(*[F.col(m).cast("string") for m in members]))
    return g.select(cell.alias("cell"), "streams", "facts", "max_popularity", "credits", "nationalities")


#: How a fact finds its row in each dimension: key of the fact, key of the dimension.
DIMENSION_KEYS = {
    "dim_time": ("date_id", "date_id"), "dim_album": ("album_id", "album_id"), "dim_sound": ("sound_id", "sound_id"),
    "dim_track": ("track_id", "track_id"), "dim_virality": ("virality_tier", "virality_tier"),
    "dim_artist": ("main_artist_id", "artist_id"),
}


def drill_through(tables: Mapping[str, DataFrame], keep: Mapping[str, Sequence] | None = None,
                  leave_out: Mapping[str, Sequence] | None = None) -> DataFrame:
    """The facts beneath chosen members, one row each with readable names and measures.

    ``keep`` and ``leave_out`` map attributes such as ``dim_time.season`` to members. None is a member like any other, also
    where a fact has no row in the dimension. Only the dimensions that filters or results name are joined.
    """
    keep, leave_out = keep or {}, leave_out or {}
    shown = ["dim_track.title", "dim_artist.name", "dim_artist.region", "dim_sound.mood", "dim_track.n_tokens"]
    columns: dict[str, set[str]] = {}
    for attribute in [*keep, *leave_out, *shown]:
        dimension, column = attribute.split(".")
        if dimension not in DIMENSION_KEYS or column not in tables[dimension].columns:
            raise ValueError(f"unknown attribute: {attribute}")
        columns.setdefault(dimension, set()).add(column)

    def chosen(attribute: str, members: Sequence) -> Column:
        value = F.col(attribute)
        return F.coalesce(value.isin([m for m in members if m is not None]), F.lit(False)) | (value.isNull() & F.lit(None in members))

    rows = tables["fact_streams"]
    for dimension in sorted(columns, key=lambda d: all(not a.startswith(f"{d}.") for a in [*keep, *leave_out])):
        own, other = DIMENSION_KEYS[dimension]
        members = tables[dimension].select(F.col(other).alias(f"_{dimension}"), F.struct(*sorted(columns[dimension])).alias(dimension))
        rows = rows.join(members, F.col(own) == F.col(f"_{dimension}"), "left")
        for attribute, wanted in keep.items():
            if attribute.startswith(f"{dimension}."):
                rows = rows.where(chosen(attribute, wanted))
        for attribute, unwanted in leave_out.items():
            if attribute.startswith(f"{dimension}."):
                rows = rows.where(~chosen(attribute, unwanted))
    return rows.select("fact_id", "track_id", "dim_track.title", F.col("dim_artist.name").alias("artist_name"), "dim_artist.region",
                       "date_id", "dim_sound.mood", "streams_1month", "popularity", "dim_track.n_tokens")


HIERARCHIES = {
    "time": ("fact", ["year", "quarter", "month", "day"]),
    "place": ("artist", ["country", "region", "province", "birth_place"]),
}


def cube_rollup(fact: DataFrame, artists: DataFrame, hierarchies: Sequence[str] = ("time", "place")) -> DataFrame:
    """Streams and facts at every level of each hierarchy, grand total included.

    Columns: hierarchy, level (0 = all), m1..m4 (members as text, NULL beyond the level), streams,
    facts.  ``grouping_id`` separates a subtotal from a NULL member, so every node equals the sum
    of its children.
    """
    parts = []
    for h in hierarchies:
        src, levels = HIERARCHIES[h]
        if src == "artist":
            a = artists.select(F.col("artist_id").alias("_main"), *[F.col(c).alias(f"_l{i}")
                                                                    for i, c in enumerate(levels)])
            f = fact.join(a, fact["main_artist_id"] == a["_main"], "left")
        else:
            f = fact.select("*", *[F.col(c).alias(f"_l{i}") for i, c in enumerate(levels)])
        cols = [f"_l{i}" for i in range(len(levels))]
        g = f.rollup(*cols).agg(F.sum("streams_1month").cast("bigint").alias("streams"),
                                F.count(F.lit(1)).alias("facts"), F.grouping_id(*cols).alias("_gid"))
        depth = len(levels)
        # grouping_id bit i (from the right) is set when level depth-1-i is rolled up.
        level = sum((1 - F.col("_gid").bitwiseAND(1 << (depth - 1 - i)).cast("boolean").cast("int"))
                    for i in range(depth))
        out = g.select(F.lit(h).alias("hierarchy"), level.cast("int").alias("level"),
                       *[F.col(c).cast("string").alias(f"m{i + 1}") for i, c in enumerate(cols)], "streams", "facts")
        parts.append(out)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def cube_many_to_many(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Streams and fact counts per credited (artist_id, role), each fact once per cell."""
    credits = bridge.select("track_id", "artist_id", "role").distinct()
    j = credits.join(fact.select("track_id", "fact_id", "streams_1month"), "track_id")
    return j.groupBy("artist_id", "role").agg(F.sum("streams_1month").cast("bigint").alias("streams"),
                                              F.count_distinct("fact_id").alias("facts"))


def top_mood(fact: DataFrame) -> DataFrame:
    """Per year (0 included), the non-NULL mood with most streams per fact, ties to the smaller name."""
    per = (fact.filter(F.col("mood").isNotNull()).groupBy("year", "mood")
           .agg((F.sum("streams_1month") / F.count(F.lit(1))).alias("streams_per_track")))
    # The aggregated table has one row per (year, mood), so ranking inside each year is cheap.
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("streams_per_track"), F.asc("mood")))
    return per.withColumn("_r", rank).filter(F.col("_r") == 1).select(
        "year", F.col("mood").alias("top_mood"), "streams_per_track")


def avg_words(fact: DataFrame) -> DataFrame:
    """Per mood (NULL a group), mean token count over the distinct tracks of its facts."""
    distinct_tracks = fact.select("mood", "track_id", "n_tokens").dropDuplicates(["mood", "track_id"])
    return distinct_tracks.groupBy("mood").agg(F.avg("n_tokens").alias("avg_words"))


def monthly_geo_streams(fact: DataFrame, artists: DataFrame, hidden: str = "Unknown") -> DataFrame:
    """Streams per (month, country) and (month, country, region) of the main artist.

    Blank or NULL country and region show as ``hidden``.  Rows whose region member is ``hidden``,
    and country totals whose country is ``hidden``, are removed after aggregation; a known region
    of an unknown country keeps its region row.
    """
    a = artists.select(F.col("artist_id").alias("_main"), bands.unknown_label("country", hidden).alias("country"),
                       bands.unknown_label("region", hidden).alias("region"))
    f = fact.join(a, fact["main_artist_id"] == a["_main"], "left").select(
        "month", F.coalesce("country", F.lit(hidden)).alias("country"),
        F.coalesce("region", F.lit(hidden)).alias("region"), "streams_1month")
    g = f.rollup("month", "country", "region").agg(F.sum("streams_1month").cast("bigint").alias("streams"),
                                                   F.grouping_id("month", "country", "region").alias("_gid"))
    # Keep (month, country, region) cells (gid 0) and (month, country) totals (gid 1).
    g = g.filter(F.col("_gid").isin(0, 1))
    keep = ((F.col("_gid") == 0) & (F.col("region") != hidden)) | ((F.col("_gid") == 1) & (F.col("country") != hidden))
    return g.filter(keep).select("month", "country", F.when(F.col("_gid") == 0, F.col("region")).alias("region"),
                                 "streams")


def weighted_year_share(fact: DataFrame, bridge: DataFrame, credit: str = "all") -> DataFrame:
    """Role-weighted streams per (artist, year) over dated facts, plus an 'All' row per year
    (artist_id NULL); share = weighted / the year's All value.

    ``credit="all"`` credits every bridge row's artist; ``credit="main"`` keeps only bridge rows
    whose artist is the fact's main artist.
    """
    f = fact.filter(F.col("year") != 0).select("track_id", "year", "streams_1month", "main_artist_id")
    j = f.join(bridge.select("track_id", "artist_id", "role"), "track_id")
    if credit == "main":
        j = j.filter(F.col("artist_id") == F.col("main_artist_id"))
    weighted = F.col("streams_1month").cast("decimal(20,0)") * bands.role_weight("role")
    per = j.groupBy("artist_id", "year").agg(F.sum(weighted).alias("_w"))
    totals = per.groupBy("year").agg(F.sum("_w").alias("_tot"))
    artists_rows = per.filter(F.col("_w") > 0).join(totals, "year")
    all_rows = totals.select(F.lit(None).cast("bigint").alias("artist_id"), "year", F.col("_tot").alias("_w"), "_tot")
    both = artists_rows.select("artist_id", "year", "_w", "_tot").unionByName(all_rows)
    return both.select("artist_id", "year", F.col("_w").cast("double").alias("weighted_streams"),
                       F.try_divide(F.col("_w").cast("double"), F.col("_tot").cast("double")).alias("share"))


def mood_yoy(fact: DataFrame, years: DataFrame, include_undated: bool = False) -> DataFrame:
    """Year-over-year change of streams per mood, stepping over years without tracks.

    ``years``: the year members (``dim_time.year``).  The previous of a year is the next smaller
    member present.  One row per (mood, year) where this or the previous year has streams for the
    mood; change = (streams - previous) / previous, NULL when previous is NULL or 0, -1 when the
    mood has none this year but some the year before.
    """
    y = years.select("year").distinct()
    if not include_undated:
        y = y.filter(F.col("year") != 0)
    # The distinct years form a small table (one row per calendar year), so a global window is fine.
    steps = y.select("year", F.lag("year").over(Window.orderBy("year")).alias("prev_year"),
                     F.lead("year").over(Window.orderBy("year")).alias("next_year"))
    f = fact if include_undated else fact.filter(F.col("year") != 0)
    s = f.groupBy("mood", "year").agg(F.sum("streams_1month").cast("bigint").alias("streams"))
    s = s.join(steps, "year")
    keys = s.select("mood", "year").unionByName(
        s.filter(F.col("next_year").isNotNull()).select("mood", F.col("next_year").alias("year"))).distinct()
    keys = keys.join(steps.select("year", "prev_year"), "year")
    cur = s.select(F.col("mood").alias("_m1"), F.col("year").alias("_y1"), F.col("streams"))
    prev = s.select(F.col("mood").alias("_m2"), F.col("year").alias("_y2"), F.col("streams").alias("previous"))
    j = keys.join(cur, keys["mood"].eqNullSafe(cur["_m1"]) & (keys["year"] == cur["_y1"]), "left")
    j = j.join(prev, j["mood"].eqNullSafe(prev["_m2"]) & (j["prev_year"] == prev["_y2"]), "left")
    change = F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(None).cast("double")).otherwise(
        (F.coalesce(F.col("streams"), F.lit(0)) - F.col("previous")).cast("double") / F.col("previous"))
    return j.select("mood", "year", "streams", "previous", change.alias("change"))


def dashboard_tables(fact: DataFrame, tracks: DataFrame, artists: DataFrame, sounds: DataFrame,
                     top_n: int = 10) -> dict[str, DataFrame]:
    """Tables behind the dashboard: top tracks and main artists by streams, yearly trend, mood
    shares, correlations of the audio features, and artists by country and region.

    ``sounds`` has the features as measured: a track that lacks one is left out of that feature's correlations."""
    from starlens.sources.tables import AUDIO_FEATURES

    top_tracks = (fact.join(tracks.select("track_id", "title"), "track_id")
                  .select("track_id", "title", "streams_1month")
                  .orderBy(F.desc("streams_1month"), "track_id").limit(top_n))
    top_artists = (fact.filter(F.col("main_artist_id").isNotNull()).groupBy("main_artist_id")
                   .agg(F.sum("streams_1month").cast("bigint").alias("streams"))
                   .join(artists.select(F.col("artist_id").alias("main_artist_id"), "name"), "main_artist_id")
                   .orderBy(F.desc("streams"), "main_artist_id").limit(top_n))
    yearly = (fact.filter(F.col("year") != 0).groupBy("year")
              .agg(F.sum("streams_1month").cast("bigint").alias("streams"), F.count(F.lit(1)).alias("facts"))
              .orderBy("year"))
    moods = fact.groupBy("mood").agg(F.sum("streams_1month").cast("bigint").alias("streams"))
    # One row per mood: the total over this small table needs no shuffle of facts.
    mood_share = moods.withColumn("share", F.col("streams") / F.sum("streams").over(Window.partitionBy()))
    pairs = [(a, b) for i, a in enumerate(AUDIO_FEATURES) for b in AUDIO_FEATURES[i + 1:]]
    corr_row = sounds.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
    corr = corr_row.select(F.inline(F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                                       F.col(f"`{a}|{b}`").alias("corr")) for a, b in pairs])))
    places = (artists.groupBy(bands.unknown_label("country").alias("country"),
                              bands.unknown_label("region").alias("region"))
              .agg(F.count(F.lit(1)).alias("artists")).orderBy(F.desc("artists"), "country", "region"))
    return {"top_tracks": top_tracks, "top_artists": top_artists, "yearly_trend": yearly, "mood_share": mood_share,
            "feature_correlation": corr, "artists_by_place": places}


def dashboard_long(tables: dict[str, DataFrame]) -> DataFrame:
    """The dashboard tables in one long frame: table_name, label, sublabel, value."""
    def norm(name, df, label, sub, value):
        return df.select(F.lit(name).alias("table_name"), F.col(label).cast("string").alias("label"),
                         (F.col(sub).cast("string") if sub else F.lit(None).cast("string")).alias("sublabel"),
                         F.col(value).cast("double").alias("value"))

    parts = [norm("top_tracks", tables["top_tracks"], "track_id", "title", "streams_1month"),
             norm("top_artists", tables["top_artists"], "main_artist_id", "name", "streams"),
             norm("yearly_trend", tables["yearly_trend"], "year", None, "streams"),
             norm("mood_share", tables["mood_share"], "mood", None, "share"),
             norm("feature_correlation", tables["feature_correlation"], "feature_a", "feature_b", "corr"),
             norm("artists_by_place", tables["artists_by_place"], "country", "region", "artists")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
