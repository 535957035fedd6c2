"""Enrichment from stored service answers: video ids and statistics, artist registry candidates,
birth areas and their place hierarchy, merges and manual place overrides.

The answers were fetched once and stored as tables; these operators join them
to the records instead of calling services row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The twenty Italian regions, as area names spell them.
ITALIAN_REGIONS = [
    "Abruzzo", "Basilicata", "Calabria", "Campania", "Emilia-Romagna",
    "Friuli-Venezia Giulia", "Lazio", "Liguria", "Lombardia", "Marche",
    "Molise", "Piemonte", "Puglia", "Sardegna", "Sicilia", "Toscana",
    "Trentino-Alto Adige", "Umbria", "Valle d'Aosta", "Veneto",
]
# Area types that may name a province.
PROVINCE_TYPES = ["Subdivision", "District", "County", "Municipality"]
PLACE_FIELDS = ["birth_date", "birth_place", "province", "region", "country"]
HOME_COUNTRY_FETCHED = "Italy"
HOME_COUNTRY_STORED = "Italia"
HOME_NATIONALITY = "Italiana"


# ---- videos ------------------------------------------------------------------------------------
def search_query(artist, title) -> Column:
    """'<artist> <title> official video'; NULL when either part is NULL."""
    return F.concat(artist, F.lit(" "), title, F.lit(" official video"))


def top_hits(video_search: DataFrame) -> DataFrame:
    """(query, hit): the non-NULL video id with the smallest rank per query, ties to the smaller id.

    Repeated searches repeat their rows exactly, which the aggregation absorbs.
    """
    return (video_search.filter(F.col("video_id").isNotNull())
            .groupBy("query").agg(F.min(F.struct("rank", "video_id")).alias("_best"))
            .select("query", F.col("_best.video_id").alias("hit")))


def attach_video_ids(tracks: DataFrame, video_search: DataFrame) -> DataFrame:
    """Give tracks without a video id the top search hit for their artist-title query.

    A non-empty ``video_id`` is kept and never looked up: only the rows lacking
    one are joined to the search answers, so re-running on the output changes
    nothing.  Adds ``from_search`` (true when the id came from the search).
    """
    has_id = F.col("video_id").isNotNull() & (F.col("video_id") != "")
    done = tracks.filter(has_id).withColumn("from_search", F.lit(False))
    todo = tracks.filter(~has_id | F.col("video_id").isNull())
    todo = todo.withColumn("_q", search_query(F.col("primary_artist"), F.col("title")))
    looked = todo.join(top_hits(video_search), todo["_q"] == F.col("query"), "left")
    looked = looked.withColumn("video_id", F.col("hit")).withColumn("from_search", F.col("hit").isNotNull())
    return done.unionByName(looked.drop("_q", "query", "hit"))


def parse_video_stats(video_responses: DataFrame, absent: int | None = 0) -> DataFrame:
    """One typed row per returned video of every stored statistics batch.

    Counts are longs (NULL or unparsable gives ``absent``); duration, definition,
    publish time and category stay text (NULL when absent).  ``pos`` is the
    position inside the batch.  Items with a NULL id are dropped.
    """
    count = lambda c: F.coalesce(F.col(c).try_cast("bigint"), F.lit(absent).cast("bigint"))
    items = video_responses.select("batch_no", "fetched_at", F.posexplode("items").alias("pos", "it"))
    items = items.filter(F.col("it.id").isNotNull())
    return items.select(
        "batch_no", F.col("it.id").alias("video_id"), "fetched_at",
        count("it.statistics.viewCount").alias("view_count"),
        count("it.statistics.likeCount").alias("like_count"),
        count("it.statistics.commentCount").alias("comment_count"),
        F.col("it.contentDetails.duration").alias("duration"),
        F.col("it.contentDetails.definition").alias("definition"),
        F.col("it.snippet.publishedAt").alias("published_at"),
        F.col("it.snippet.categoryId").alias("category_id"), "pos")


STAT_COLUMNS = ["batch_no", "fetched_at", "view_count", "like_count", "comment_count", "duration", "definition",
                "published_at", "category_id"]


def latest_video_stats(stats: DataFrame) -> DataFrame:
    """One row per video: the values of its latest fetch (fetched_at, then batch_no, then position)."""
    packed = F.struct(*[F.col(c) for c in STAT_COLUMNS])
    order = F.struct("fetched_at", "batch_no", "pos")
    return stats.groupBy("video_id").agg(F.max_by(packed, order).alias("s")).select("video_id", "s.*")


def attach_video_stats(tracks: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``yt_*`` statistics of each track's video (all NULL without one) and ``has_stats``."""
    s = latest.select(
        F.col("video_id").alias("_vid"), F.col("view_count").alias("yt_view_count"),
        F.col("like_count").alias("yt_like_count"), F.col("comment_count").alias("yt_comment_count"),
        F.col("duration").alias("yt_duration"), F.col("definition").alias("yt_definition"),
        F.col("published_at").alias("yt_published_at"), F.col("category_id").alias("yt_category_id"),
        F.lit(True).alias("has_stats"))
    out = tracks.join(s, tracks["video_id"] == F.col("_vid"), "left").drop("_vid")
    return out.withColumn("has_stats", F.coalesce("has_stats", F.lit(False)))


def video_ids_to_fetch(tracks_with_ids: DataFrame, video_responses: DataFrame, batch_size: int = 50) -> DataFrame:
    """Distinct non-empty video ids with no returned statistics, numbered in id order into batches."""
    from starlens.operators.ordering import sequential_ids

    wanted = tracks_with_ids.select("video_id").filter(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    returned = parse_video_stats(video_responses).select("video_id")
    missing = wanted.distinct().join(returned, "video_id", "left_anti")
    numbered = sequential_ids(missing, "video_id", "_n", start=0)
    return numbered.select("video_id", F.floor(F.col("_n") / batch_size).cast("bigint").alias("batch"))


# ---- artist registry ---------------------------------------------------------------------------
def best_candidate(candidates: DataFrame, max_candidates: int = 5, min_points: int = 80) -> DataFrame:
    """The best registry candidate for each searched name, preferring Italian persons.

    Of the first ``max_candidates`` elements, only type 'Person' counts.  Points are the score,
    +40 when Italian (country 'IT', or 'italian' in the disambiguation, or 'italy' in the area
    name, case ignored), +10 when an alias equals the searched name ignoring case.  The highest
    wins, ties to the earlier element; it is chosen only above ``min_points``.
    Returns ``artist_name, candidate_id, points`` (both NULL when nothing is chosen), one row per
    input row.
    """
    def points(c):
        italian = ((c["country"] == "IT")
                   | F.coalesce(F.lower(c["disambiguation"]).contains("italian"), F.lit(False))
                   | F.coalesce(F.lower(c["area"]["name"]).contains("italy"), F.lit(False)))
        alias = F.coalesce(F.exists(c["aliases"], lambda a: F.lower(a["name"]) == F.lower(F.col("artist_name"))),
                           F.lit(False))
        return (F.coalesce(c["score"], F.lit(0)) + F.when(italian, 40).otherwise(0)
                + F.when(alias, 10).otherwise(0))

    first = F.slice(F.col("artists"), 1, max_candidates)
    scored = F.transform(first, lambda c, i: F.struct(
        F.when(c["type"] == "Person", points(c)).alias("pts"), (-i).alias("neg_pos"), c["id"].alias("id")))
    persons = F.filter(scored, lambda s: s["pts"].isNotNull())
    best = F.array_max(persons)
    chosen = F.when(best["pts"] > min_points, best)
    return candidates.select("artist_name", chosen["id"].alias("candidate_id"),
                             chosen["pts"].cast("int").alias("points"))


def parse_artist_info(lookup: DataFrame) -> DataFrame:
    """Birth date text and birth area (id, name; both NULL unless the area has a name)."""
    named = F.col("begin_area.name").isNotNull()
    return lookup.select("mbid", F.col("life_span.begin").alias("birth_date"),
                         F.when(named, F.col("begin_area.id")).alias("area_id"),
                         F.when(named, F.col("begin_area.name")).alias("area_name"))


def parent_links(area_links: DataFrame) -> DataFrame:
    """Each area's first backward 'part of' link: (area_id, parent_id, parent_name, parent_type)."""
    up = area_links.filter((F.col("type") == "part of") & (F.col("direction") == "backward"))
    return (up.groupBy("area_id").agg(F.min(F.struct("position", "parent_id", "parent_name", "parent_type"))
                                      .alias("l"))
            .select("area_id", "l.parent_id", "l.parent_name", "l.parent_type"))


def resolve_hierarchy(starts: DataFrame, area_links: DataFrame, max_steps: int = 5) -> DataFrame:
    """Walk each start area up its first backward part-of links to find province, region, country.

    At most ``max_steps`` links.  A parent of type Country ends the walk and gives the country.
    A parent named after one of the twenty regions sets the region (and the country to 'Italy'
    unless a Country is reached); otherwise the first parent of a province type sets the province.
    Cycles end by the step limit.  ``starts`` has one column ``area_id``; one row per distinct start.
    The walk is unrolled into ``max_steps`` joins against the link table (one row per area).
    """
    links = parent_links(area_links)
    state = starts.select("area_id").filter(F.col("area_id").isNotNull()).distinct().select(
        "area_id", F.col("area_id").alias("cur"), F.lit(False).alias("done"),
        F.lit(None).cast("string").alias("province"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("country"))
    regions = F.array(*[F.lit(r) for r in ITALIAN_REGIONS])
    for _ in range(max_steps):
        step = state.join(links.withColumnRenamed("area_id", "_a"), F.col("cur") == F.col("_a"), "left")
        # A NULL parent type or name matches nothing, so every flag is a plain true or false.
        live = ~F.col("done") & F.col("parent_id").isNotNull()
        is_country = live & F.coalesce(F.col("parent_type") == "Country", F.lit(False))
        is_region = live & ~is_country & F.coalesce(F.array_contains(regions, F.col("parent_name")), F.lit(False))
        is_prov = (live & ~is_country & ~is_region
                   & F.coalesce(F.col("parent_type").isin(PROVINCE_TYPES), F.lit(False)))
        state = step.select(
            "area_id",
            F.when(live & ~is_country, F.col("parent_id")).otherwise(F.col("cur")).alias("cur"),
            (F.col("done") | ~live | is_country).alias("done"),
            F.when(is_prov & F.col("province").isNull(), F.col("parent_name")).otherwise(F.col("province"))
            .alias("province"),
            F.when(is_region, F.col("parent_name")).otherwise(F.col("region")).alias("region"),
            F.when(is_country, F.col("parent_name"))
            .when(is_region & F.col("country").isNull(), F.lit(HOME_COUNTRY_FETCHED))
            .otherwise(F.col("country")).alias("country"))
    return state.select("area_id", "province", "region", "country")


def missing_fields(artists: DataFrame, fields=PLACE_FIELDS) -> DataFrame:
    """Artist records with a non-empty name lacking any of ``fields`` (NULL, blank or 'nan').

    Returns ``line_no, name, missing`` with the missing field names in the order given.
    """
    def lacks(c):
        t = F.lower(F.trim(F.col(c)))
        return F.col(c).isNull() | (t == "") | (t == "nan")

    listed = F.filter(F.array(*[F.when(lacks(f), F.lit(f)) for f in fields]), lambda x: x.isNotNull())
    named = artists.filter(F.col("name").isNotNull() & (F.trim(F.col("name")) != ""))
    return named.select("line_no", "name", listed.alias("missing")).filter(F.size("missing") > 0)


def fetched_places(artists: DataFrame, candidates: DataFrame, lookup: DataFrame, area_links: DataFrame) -> DataFrame:
    """Fetched values for incomplete named records: line_no, f_birth_date, f_birth_place, f_province,
    f_region, f_country (any may be NULL)."""
    incomplete = missing_fields(artists).select("line_no", F.trim("name").alias("_name"))
    chosen = (best_candidate(candidates).filter(F.col("candidate_id").isNotNull())
              .groupBy("artist_name").agg(F.max_by("candidate_id", F.struct("points", F.col("candidate_id")))
                                          .alias("candidate_id")))
    # A registry id answered more than once keeps its most complete answer (an area, then a birth
    # date), ties to the smallest values, so the choice never depends on row order.
    info = parse_artist_info(lookup).groupBy("mbid").agg(F.min(F.struct(
        F.col("area_name").isNull().alias("_no_area"), F.col("birth_date").isNull().alias("_no_birth"),
        "birth_date", "area_id", "area_name")).alias("i"))
    info = info.select("mbid", "i.birth_date", "i.area_id", "i.area_name")
    places = resolve_hierarchy(info.select("area_id"), area_links)
    matched = (incomplete.join(chosen, incomplete["_name"] == chosen["artist_name"])
               .join(info, F.col("candidate_id") == F.col("mbid"))
               .join(places, "area_id", "left"))
    return matched.select("line_no", F.col("birth_date").alias("f_birth_date"),
                          F.col("area_name").alias("f_birth_place"), F.col("province").alias("f_province"),
                          F.col("region").alias("f_region"),
                          F.when(F.col("country") == HOME_COUNTRY_FETCHED, F.lit(HOME_COUNTRY_STORED))
                          .otherwise(F.col("country")).alias("f_country"))


def merge_enrichment(artists: DataFrame, fetched: DataFrame) -> DataFrame:
    """Every non-NULL fetched value overwrites the old one; a stored home country sets the
    home nationality.  Adds ``updated`` (any field changed).  One row per input record."""
    j = artists.join(fetched, "line_no", "left")
    out = j
    changed = F.lit(False)
    for f in PLACE_FIELDS:
        new = F.coalesce(F.col(f"f_{f}"), F.col(f))
        changed = changed | ~new.eqNullSafe(F.col(f))
        out = out.withColumn(f"_new_{f}", new)
    nat = F.when(F.col("f_country") == HOME_COUNTRY_STORED, F.lit(HOME_NATIONALITY)).otherwise(F.col("nationality"))
    changed = changed | ~nat.eqNullSafe(F.col("nationality"))
    out = out.withColumn("_new_nationality", nat).withColumn("updated", changed)
    for f in PLACE_FIELDS + ["nationality"]:
        out = out.withColumn(f, F.col(f"_new_{f}")).drop(f"_new_{f}")
    return out.drop(*[f"f_{f}" for f in PLACE_FIELDS])


OVERRIDE_FIELDS = ["birth_place", "province", "region", "country"]


def apply_overrides(artists: DataFrame, overrides: DataFrame) -> DataFrame:
    """Patch the four place fields by trimmed lowercase name; a NULL in the patch clears the value.

    An override country equal to the stored home country also sets the home nationality.  Adds
    ``overridden``.  The override list is a fixed, hand-kept table, so AQE broadcasts it.
    """
    o = overrides.select(F.lower(F.trim("name")).alias("_key"), *[F.col(f).alias(f"o_{f}") for f in OVERRIDE_FIELDS])
    o = o.groupBy("_key").agg(F.min(F.struct(*[f"o_{f}" for f in OVERRIDE_FIELDS])).alias("o")).select("_key", "o.*")
    o = o.withColumn("_hit", F.lit(True))
    j = artists.join(o, F.lower(F.trim(artists["name"])) == o["_key"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    for f in OVERRIDE_FIELDS:
        j = j.withColumn(f, F.when(hit, F.col(f"o_{f}")).otherwise(F.col(f)))
    j = j.withColumn("nationality", F.when(hit & (F.col("o_country") == HOME_COUNTRY_STORED),
                                           F.lit(HOME_NATIONALITY)).otherwise(F.col("nationality")))
    return j.withColumn("overridden", hit).drop("_key", "_hit", *[f"o_{f}" for f in OVERRIDE_FIELDS])


def repair_artist_places(artists: DataFrame, candidates: DataFrame, lookup: DataFrame, area_links: DataFrame,
                         overrides: DataFrame) -> DataFrame:
    """Find incomplete records, fill them from the stored registry answers, then apply overrides."""
    merged = merge_enrichment(artists, fetched_places(artists, candidates, lookup, area_links)).drop("updated")
    return apply_overrides(merged, overrides).drop("overridden")

