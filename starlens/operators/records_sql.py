"""Reference SQL (DuckDB dialect) for the jobs over raw records: staging, profiling,
enrichment from stored answers and imputation.  Tests compare each job with its statement."""

from starlens.operators.enrich import ITALIAN_REGIONS, PROVINCE_TYPES
from starlens.plans.star_sql import STAR_SQL, clean_date_sql, name_key_sql, safe_int_sql


def _tok(x: str) -> str:
    """Trimmed text; empty or 'None' becomes NULL."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} = '' OR {t} = 'None' THEN NULL ELSE {t} END"


INGEST_TRACK_RECORDS_SQL = f"""
SELECT rec_no, {_tok('id')} AS id, {_tok('id_artist')} AS id_artist, {_tok('title')} AS title,
       {_tok('primary_artist')} AS primary_artist, {safe_int_sql('year')} AS year, {safe_int_sql('month')} AS month,
       {safe_int_sql('day')} AS day, {safe_int_sql('disc_number')} AS disc_number,
       {safe_int_sql('track_number')} AS track_number, {safe_int_sql('swear_it')} AS swear_it,
       {safe_int_sql('swear_en')} AS swear_en, {safe_int_sql('streams_1month', 'BIGINT')} AS streams_1month
FROM tracks_raw
"""

_COORD = "coalesce(TRY_CAST(replace(trim({x}), ',', '.') AS DOUBLE), 0.0)"

INGEST_ARTIST_RECORDS_SQL = f"""
SELECT line_no, {_tok('id_author')} AS id_author, {_tok('name')} AS name, {_tok('gender')} AS gender,
       {_tok('birth_date')} AS birth_date, {_tok('country')} AS country, {_tok('region')} AS region,
       {_tok('province')} AS province, {_COORD.format(x=_tok('latitude'))} AS latitude,
       {_COORD.format(x=_tok('longitude'))} AS longitude
FROM artists_raw
"""

DEDUPE_AND_NUMBER_TRACKS_SQL = STAR_SQL + """
, albums AS (SELECT album_name, row_number() OVER (ORDER BY min(rec_no)) AS n FROM kept GROUP BY album_name)
SELECT k.rec_no, k.track_id, k.id AS original_id, k.title, k.primary_artist, k.album_name,
       printf('AL%06d', a.n) AS album_id
FROM kept k JOIN albums a ON a.album_name IS NOT DISTINCT FROM k.album_name
"""

TOP_ARTISTS_BY_MEAN_SQL = f"""
SELECT primary_artist, tracks, streams, streams / tracks AS mean_streams FROM (
  SELECT {_tok('primary_artist')} AS primary_artist, count({_tok('id')}) AS tracks,
         CAST(sum({safe_int_sql('streams_1month', 'BIGINT')}) AS BIGINT) AS streams
  FROM tracks_raw WHERE {_tok('primary_artist')} IS NOT NULL GROUP BY 1)
WHERE tracks > 0 ORDER BY mean_streams DESC, primary_artist LIMIT 10
"""

ARTIST_TOTALS_SQL = f"""
WITH t AS (SELECT {_tok('id_artist')} AS id_artist, count(*) AS n,
                  CAST(sum({safe_int_sql('streams_1month', 'BIGINT')}) AS BIGINT) AS s
           FROM tracks_raw WHERE {_tok('id_artist')} IS NOT NULL GROUP BY 1)
SELECT a.line_no, a.id_author, a.name, coalesce(t.n, 0) AS n_tracks, coalesce(t.s, 0) AS total_streams
FROM artists_raw a LEFT JOIN t ON t.id_artist = a.id_author WHERE a.id_author IS NOT NULL
"""

VALUE_COUNTS_SQL = """
SELECT language AS value, count(*) AS n FROM tracks_raw WHERE language IS NOT NULL GROUP BY language
ORDER BY n DESC, value
"""

DUPLICATE_ROWS_SQL = """
SELECT 'id' AS "check", rec_no, id, title, primary_artist, count(*) OVER (PARTITION BY id) AS group_size
FROM tracks_raw WHERE id IS NOT NULL QUALIFY group_size > 1
UNION ALL
SELECT 'title_primary_artist', rec_no, id, title, primary_artist,
       count(*) OVER (PARTITION BY title, primary_artist) AS group_size
FROM tracks_raw QUALIFY group_size > 1
"""


def _conflict(name, key, dep):
    return f"""
SELECT '{name}' AS "check", {key} AS key_value, list_sort(list(DISTINCT {dep})) AS "values", count(*) AS rows
FROM tracks_raw WHERE {key} IS NOT NULL AND {dep} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {dep}) > 1"""


KEY_CONFLICTS_SQL = " UNION ALL ".join([_conflict("id->title", "id", "title"),
                                        _conflict("id_album->album_name", "id_album", "album_name"),
                                        _conflict("id_album->id_artist", "id_album", "id_artist")])

_FEATURES = ["bpm", "rolloff", "flux", "rms", "flatness", "spectral_complexity", "pitch", "loudness"]

GROUP_COVERAGE_SQL = " UNION ALL ".join(f"""
SELECT '{f}' AS feature, count(*) AS groups, count(*) FILTER (WHERE c > 0) AS covered,
       count(*) = count(*) FILTER (WHERE c > 0) AS all_covered
FROM (SELECT primary_artist, count({f}) AS c FROM tracks_raw WHERE primary_artist IS NOT NULL GROUP BY 1)"""
                                        for f in _FEATURES)

CROSSTAB_SQL = """
WITH b AS (SELECT gender, nationality FROM artists_raw WHERE gender IS NOT NULL AND nationality IS NOT NULL)
SELECT g.gender, n.nationality, count(b.gender) AS n
FROM (SELECT DISTINCT gender FROM b) g CROSS JOIN (SELECT DISTINCT nationality FROM b) n
LEFT JOIN b ON b.gender = g.gender AND b.nationality = n.nationality
GROUP BY g.gender, n.nationality
"""

AGE_STATS_SQL = """
SELECT gender, avg(age) AS mean_age, median(age) AS median_age, count(age) AS n FROM (
  SELECT gender, 2025 - year(CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  THEN TRY_CAST(trim(birth_date) AS DATE) END) AS age
  FROM artists_raw WHERE gender IS NOT NULL)
GROUP BY gender
"""


def _lacks(f):
    return f"({f} IS NULL OR trim({f}) = '' OR lower(trim({f})) = 'nan')"


MISSING_FIELDS_SQL = """
SELECT line_no, name, list_filter([{items}], lambda x: x IS NOT NULL) AS missing
FROM artists_raw WHERE name IS NOT NULL AND trim(name) <> '' AND ({any})
""".format(items=", ".join(f"CASE WHEN {_lacks(f)} THEN '{f}' END"
                           for f in ["birth_date", "birth_place", "province", "region", "country"]),
           any=" OR ".join(_lacks(f) for f in ["birth_date", "birth_place", "province", "region", "country"]))

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       max({c}) AS max
FROM tracks_raw""" for c in ["n_sentences", "n_tokens", "char_per_tok", "avg_token_per_clause", "duration_ms",
                             "popularity"] + _FEATURES)

MISSINGNESS_MAP_SQL = """
WITH r AS (SELECT (row_number() OVER (ORDER BY rec_no) - 1) // 1000 AS block, COLUMNS(*)::VARCHAR FROM tracks_raw),
u AS (FROM r UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(* EXCLUDE (block)))))
SELECT block, "column", count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls FROM u GROUP BY block, "column"
"""

NORMALIZE_NAMES_SQL = f"""
SELECT raw_name, {name_key_sql('raw_name')} AS name_key FROM (
  SELECT name AS raw_name FROM artists_raw UNION SELECT primary_artist FROM tracks_raw
  UNION SELECT f FROM (SELECT trim(unnest(string_split(coalesce(featured_artists, ''), ','))) AS f FROM tracks_raw)
  WHERE f <> '')
WHERE raw_name IS NOT NULL
"""

CLEAN_PARTIAL_DATES_SQL = f"""
SELECT raw, {clean_date_sql('raw')} AS clean FROM (
  SELECT album_release_date AS raw FROM tracks_raw UNION SELECT birth_date FROM artists_raw) WHERE raw IS NOT NULL
"""

IMPUTE_AUDIO_FEATURES_SQL = """
WITH m AS (SELECT primary_artist, {means} FROM tracks_raw WHERE primary_artist IS NOT NULL AND primary_artist <> ''
           GROUP BY primary_artist)
SELECT t.rec_no, {fills}, CAST({filled} AS INTEGER) AS filled
FROM tracks_raw t LEFT JOIN m ON m.primary_artist = t.primary_artist
""".format(means=", ".join(f"avg({f}) AS m_{f}" for f in _FEATURES),
           fills=", ".join(f"coalesce(t.{f}, m.m_{f}) AS {f}" for f in _FEATURES),
           filled=" + ".join(f"CAST(t.{f} IS NULL AND m.m_{f} IS NOT NULL AS INTEGER)" for f in _FEATURES))

FEATURED_NAMES_TO_RESOLVE_SQL = f"""
WITH names AS (
  SELECT rec_no, -1 AS pos, trim(primary_artist) AS nm FROM tracks_raw
  UNION ALL
  SELECT rec_no, pos, nm FROM (
    SELECT rec_no, trim(unnest(string_split(coalesce(featured_artists, ''), ','))) AS nm,
           generate_subscripts(string_split(coalesce(featured_artists, ''), ','), 1) AS pos FROM tracks_raw)
),
keyed AS (SELECT *, {name_key_sql('nm')} AS name_key FROM names WHERE nm IS NOT NULL AND nm <> ''),
rec AS (SELECT DISTINCT {name_key_sql('name')} AS name_key FROM artists_raw WHERE name IS NOT NULL)
SELECT name_key, arg_min(nm, rec_no * 100000 + pos) AS first_spelling, count(*) AS credits
FROM keyed WHERE name_key NOT IN (SELECT name_key FROM rec WHERE name_key IS NOT NULL) GROUP BY name_key
"""

# ---- stored service answers ---------------------------------------------------------------------
_COUNT = "coalesce(TRY_CAST({x} AS BIGINT), 0)"

PARSE_VIDEO_STATS_SQL = f"""
SELECT batch_no, it.id AS video_id, fetched_at, {_COUNT.format(x='it.statistics.viewCount')} AS view_count,
       {_COUNT.format(x='it.statistics.likeCount')} AS like_count,
       {_COUNT.format(x='it.statistics.commentCount')} AS comment_count,
       it.contentDetails.duration AS duration, it.contentDetails.definition AS definition,
       it.snippet.publishedAt AS published_at, it.snippet.categoryId AS category_id
FROM (SELECT batch_no, fetched_at, unnest(items) AS it FROM video_responses) WHERE it.id IS NOT NULL
"""

_PARSED_POS = f"""
parsed AS (
  SELECT batch_no, fetched_at, pos, it.id AS video_id, {_COUNT.format(x='it.statistics.viewCount')} AS view_count,
         {_COUNT.format(x='it.statistics.likeCount')} AS like_count,
         {_COUNT.format(x='it.statistics.commentCount')} AS comment_count,
         it.contentDetails.duration AS duration, it.contentDetails.definition AS definition,
         it.snippet.publishedAt AS published_at
  FROM (SELECT batch_no, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM video_responses)
  WHERE it.id IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY video_id
                                                         ORDER BY fetched_at DESC, batch_no DESC, pos DESC) AS r
                             FROM parsed) WHERE r = 1
)"""

LATEST_VIDEO_STATS_SQL = "WITH " + _PARSED_POS + """
SELECT video_id, fetched_at, view_count, like_count, comment_count FROM latest
"""

_HITS = """
hits AS (SELECT query, arg_min(video_id, (rank, video_id)) AS hit FROM video_search WHERE video_id IS NOT NULL
         GROUP BY query),
with_ids AS (
  SELECT t.rec_no, CASE WHEN t.video_id IS NOT NULL AND t.video_id <> '' THEN t.video_id ELSE h.hit END AS video_id,
         (NOT (t.video_id IS NOT NULL AND t.video_id <> '')) AND h.hit IS NOT NULL AS from_search
  FROM tracks_raw t LEFT JOIN hits h
    ON NOT (t.video_id IS NOT NULL AND t.video_id <> '')
   AND h.query = t.primary_artist || ' ' || t.title || ' official video'
)"""

ATTACH_VIDEO_IDS_SQL = "WITH " + _HITS + "\nSELECT rec_no, video_id, from_search FROM with_ids"

ATTACH_VIDEO_STATS_SQL = "WITH " + _HITS + "," + _PARSED_POS + """
SELECT w.rec_no, w.video_id, l.view_count AS yt_view_count, l.like_count AS yt_like_count,
       l.comment_count AS yt_comment_count, l.duration AS yt_duration, l.definition AS yt_definition,
       l.published_at AS yt_published_at, l.video_id IS NOT NULL AS has_stats
FROM with_ids w LEFT JOIN latest l ON l.video_id = w.video_id
"""

_TIER = ("CASE WHEN {x} IS NULL THEN 'Unknown' WHEN {x} >= 50000000 THEN 'Global Hit' WHEN {x} >= 10000000 "
         "THEN 'Mainstream' WHEN {x} >= 1000000 THEN 'Trending' WHEN {x} >= 100000 THEN 'Emerging' ELSE 'Niche' END")

VIRALITY_TIERS_SQL = "WITH " + _HITS + "," + _PARSED_POS + f"""
SELECT w.rec_no, l.view_count AS yt_view_count, {_TIER.format(x='l.view_count')} AS virality_tier
FROM with_ids w LEFT JOIN latest l ON l.video_id = w.video_id
"""

VIDEO_IDS_TO_FETCH_SQL = "WITH " + _HITS + "," + _PARSED_POS + """
SELECT video_id, (row_number() OVER (ORDER BY video_id) - 1) // 50 AS batch FROM (
  SELECT DISTINCT video_id FROM with_ids WHERE video_id IS NOT NULL AND video_id <> ''
  AND video_id NOT IN (SELECT video_id FROM parsed))
"""

_BEST_CTES = """
c AS (
  SELECT row_number() OVER () AS rid, artist_name, artists FROM artist_candidates
),
e AS (
  SELECT rid, artist_name, a.id AS id, pos,
         coalesce(a.score, 0)
         + CASE WHEN a.country = 'IT' OR coalesce(contains(lower(a.disambiguation), 'italian'), false)
                     OR coalesce(contains(lower(a.area.name), 'italy'), false) THEN 40 ELSE 0 END
         + CASE WHEN coalesce(len(list_filter(a.aliases, lambda x: lower(x.name) = lower(artist_name))) > 0, false)
                THEN 10 ELSE 0 END AS pts
  FROM (SELECT rid, artist_name, unnest(artists[1:5]) AS a, generate_subscripts(artists[1:5], 1) AS pos FROM c)
  WHERE a.type = 'Person'
),
best AS (SELECT rid, arg_max(id, pts * 100 - pos) AS id, max(pts) AS pts FROM e GROUP BY rid)"""

BEST_CANDIDATE_SQL = "WITH " + _BEST_CTES + """
SELECT c.artist_name, CASE WHEN b.pts > 80 THEN b.id END AS candidate_id,
       CAST(CASE WHEN b.pts > 80 THEN b.pts END AS INTEGER) AS points
FROM c LEFT JOIN best b USING (rid)
"""

PARSE_ARTIST_INFO_SQL = """
SELECT mbid, life_span."begin" AS birth_date,
       CASE WHEN begin_area.name IS NOT NULL THEN begin_area.id END AS area_id,
       begin_area.name AS area_name
FROM artist_lookup
"""

APPLY_OVERRIDES_SQL = """
WITH o AS (SELECT lower(trim(name)) AS k, min((birth_place, province, region, country)) AS v
           FROM place_overrides GROUP BY 1)
SELECT a.line_no,
       CASE WHEN o.k IS NOT NULL THEN o.v[1] ELSE a.birth_place END AS birth_place,
       CASE WHEN o.k IS NOT NULL THEN o.v[2] ELSE a.province END AS province,
       CASE WHEN o.k IS NOT NULL THEN o.v[3] ELSE a.region END AS region,
       CASE WHEN o.k IS NOT NULL THEN o.v[4] ELSE a.country END AS country,
       CASE WHEN o.k IS NOT NULL AND o.v[4] = 'Italia' THEN 'Italiana' ELSE a.nationality END AS nationality,
       o.k IS NOT NULL AS overridden
FROM artists_raw a LEFT JOIN o ON o.k = lower(trim(a.name))
"""

STREAMS_BY_SCRAPE_DAY_SQL = f"""
SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       CAST(sum({safe_int_sql('streams_1month', 'BIGINT')}) AS BIGINT) AS streams, count(DISTINCT id) AS distinct_ids
FROM tracks_raw GROUP BY 1
"""

INGEST_TRACKS_STREAM_SQL = f"""
SELECT id, rec_no, title, primary_artist, streams_1month, scraped_at FROM (
  SELECT {_tok('id')} AS id, rec_no, {_tok('title')} AS title, {_tok('primary_artist')} AS primary_artist,
         {safe_int_sql('streams_1month', 'BIGINT')} AS streams_1month, scraped_at,
         row_number() OVER (PARTITION BY {_tok('id')} ORDER BY rec_no) AS r
  FROM tracks_raw) WHERE id IS NOT NULL AND r = 1
"""

# ---- bands, labels and virality over the star ----------------------------------------------------
_BLANK = "({x} IS NULL OR trim({x}) = '')"


def _vulgarity(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'Unknown' WHEN {x} = 0 THEN 'Clean (0)' WHEN {x} <= 3 THEN 'Low (1-3)' "
            f"WHEN {x} <= 15 THEN 'High (4-15)' ELSE 'Extreme (>15)' END")


TRACK_BANDS_SQL = STAR_SQL + f"""
, t AS (
  SELECT track_id, {safe_int_sql('swear_it')} AS swear_it, {safe_int_sql('swear_en')} AS swear_en,
         coalesce(n_tokens, 0.0) AS n_tokens, coalesce(char_per_tok, 0.0) AS char_per_tok,
         coalesce(avg_token_per_clause, 0.0) AS avg_token_per_clause, coalesce(duration_ms, 0.0) AS duration_ms
  FROM kept)
SELECT track_id, {_vulgarity('swear_it')} AS vulgarity_it, {_vulgarity('swear_en')} AS vulgarity_en,
       CASE WHEN n_tokens < 100 THEN 'Instrumental/Minimal (<100)' WHEN n_tokens < 370 THEN 'Short Lyrical'
            WHEN n_tokens < 615 THEN 'Standard Pop' ELSE 'Verbose Rap (>615)' END AS lyrical_density,
       CASE WHEN char_per_tok < 3.8 THEN 'Simple Words' WHEN char_per_tok <= 4.2 THEN 'Average'
            ELSE 'Complex Words' END AS vocabulary,
       CASE WHEN avg_token_per_clause < 5 THEN 'Fragmented/Short' WHEN avg_token_per_clause <= 10 THEN 'Standard Flow'
            ELSE 'Dense/Long Sentences' END AS sentence_flow,
       CASE WHEN duration_ms < 150000 THEN 'Short (< 2:30)' WHEN duration_ms < 270000 THEN 'Radio Standard'
            ELSE 'Long/Extended (> 4:30)' END AS duration_band
FROM t
"""

GEO_FALLBACK_SQL = STAR_SQL + f"""
, g AS (
  SELECT artist_id,
         CASE WHEN {_BLANK.format(x='country')} THEN NULL ELSE country END AS c,
         CASE WHEN {_BLANK.format(x='region')} THEN NULL ELSE region END AS r,
         CASE WHEN {_BLANK.format(x='province')} THEN NULL ELSE province END AS p,
         CASE WHEN {_BLANK.format(x='birth_place')} THEN NULL ELSE birth_place END AS b
  FROM dim_artist_full),
f AS (
  SELECT *, CASE WHEN c = 'Italy' THEN 'Unknown (Italy)' ELSE coalesce(c, 'Unknown') END AS from_country FROM g)
SELECT artist_id, coalesce(c, 'Unknown') AS country_label, coalesce(r, from_country) AS region_label,
       coalesce(p, 'Unknown (' || r || ')', from_country) AS province_label,
       coalesce(b, 'Unknown (' || p || ')', 'Unknown (' || r || ')', from_country) AS place_label
FROM f
"""

_KEPT_TIERS = STAR_SQL + "," + _HITS + "," + _PARSED_POS + f""",
kept_tiers AS (
  SELECT k.track_no, k.track_id, {_TIER.format(x='l.view_count')} AS virality_tier
  FROM kept k JOIN with_ids w USING (rec_no) LEFT JOIN latest l ON l.video_id = w.video_id)"""

DIM_VIRALITY_SQL = _KEPT_TIERS + """
SELECT CAST(row_number() OVER (ORDER BY min(track_no)) AS INTEGER) AS virality_id, virality_tier
FROM kept_tiers GROUP BY virality_tier
"""

VIRALITY_EXPLICIT_SQL = _KEPT_TIERS + """
SELECT t.virality_tier, f.explicit, avg(f.streams_1month) AS streams_mean, count(DISTINCT f.track_id) AS track_count
FROM fact f JOIN kept_tiers t ON t.track_no = f.fact_id
GROUP BY t.virality_tier, f.explicit
"""


FACT_STREAMS_SQL = _KEPT_TIERS + """
SELECT f.fact_id, f.track_id, f.album_id, f.date_id, f.sound_id, f.main_artist_id, t.virality_tier,
       f.streams_1month, f.popularity
FROM fact f LEFT JOIN kept_tiers t ON t.track_no = f.fact_id
"""

REFRESH_WAREHOUSE_SQL = STAR_SQL + """
SELECT fact_id, track_id, album_id, date_id, sound_id, main_artist_id, streams_1month, popularity FROM fact
"""

# ---- scaling, pairing by position, area hierarchy ---------------------------------------------------
_ALL_FEATURES = " AND ".join(f"{f} IS NOT NULL" for f in _FEATURES)

MINMAX_SCALE_SQL = f"""
WITH c AS (SELECT rec_no, {", ".join(_FEATURES)} FROM tracks_raw WHERE {_ALL_FEATURES}),
s AS (SELECT {", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in _FEATURES)} FROM c)
SELECT rec_no, {", ".join(
    f"CASE WHEN s.hi_{f} = s.lo_{f} THEN 0.0 ELSE (c.{f} - s.lo_{f}) / (s.hi_{f} - s.lo_{f}) END AS {f}"
    for f in _FEATURES)}
FROM c CROSS JOIN s
"""

POSITIONAL_JOIN_SQL = STAR_SQL + "," + _PARSED_POS + """,
stats AS (SELECT video_id, view_count, row_number() OVER (ORDER BY batch_no, pos) AS i FROM parsed)
SELECT printf('TR%06d', k.track_no) AS track_id, k.track_id AS original_id, s.video_id, s.view_count
FROM kept k JOIN stats s ON s.i = k.track_no
"""

def _sql_texts(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _area_walk(starts: str) -> str:
    """CTEs ``links``, ``starts`` (from the given SELECT of ``area_id``), ``walk`` and ``places``."""
    return f"""
links AS (
  SELECT area_id, parent_id, parent_name, parent_type FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY position, parent_id) AS r
    FROM area_links WHERE type = 'part of' AND direction = 'backward')
  WHERE r = 1
),
starts AS ({starts}),
walk AS (
  SELECT area_id, area_id AS cur, false AS done, CAST(NULL AS VARCHAR) AS province,
         CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS country, 0 AS step
  FROM starts
  UNION ALL
  SELECT area_id, CASE WHEN live AND NOT is_c THEN parent_id ELSE cur END,
         done OR NOT live OR is_c,
         CASE WHEN is_p AND province IS NULL THEN parent_name ELSE province END,
         CASE WHEN is_r THEN parent_name ELSE region END,
         CASE WHEN is_c THEN parent_name WHEN is_r AND country IS NULL THEN 'Italy' ELSE country END,
         step + 1
  FROM (
    SELECT *, live AND NOT is_c AND NOT is_r AND coalesce(parent_type IN ({_sql_texts(PROVINCE_TYPES)}), false) AS is_p
    FROM (
      SELECT *, live AND NOT is_c AND coalesce(parent_name IN ({_sql_texts(ITALIAN_REGIONS)}), false) AS is_r
      FROM (
        SELECT *, live AND coalesce(parent_type = 'Country', false) AS is_c
        FROM (
          SELECT w.*, l.parent_id, l.parent_name, l.parent_type, (NOT w.done AND l.parent_id IS NOT NULL) AS live
          FROM walk w LEFT JOIN links l ON l.area_id = w.cur
          WHERE w.step < 5))))
),
places AS (SELECT area_id, province, region, country FROM walk WHERE step = 5)"""


RESOLVE_HIERARCHY_SQL = "WITH RECURSIVE " + _area_walk(
    "SELECT DISTINCT begin_area.id AS area_id FROM artist_lookup WHERE begin_area.id IS NOT NULL") + """
SELECT area_id, province, region, country FROM places
"""

_PLACE_FIELDS = ["birth_date", "birth_place", "province", "region", "country"]

_MERGE_CTES = _BEST_CTES + """,
cand AS (SELECT c.artist_name, CASE WHEN b.pts > 80 THEN b.id END AS candidate_id,
                CASE WHEN b.pts > 80 THEN b.pts END AS points FROM c LEFT JOIN best b USING (rid)),
chosen AS (SELECT artist_name, candidate_id FROM (
             SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY points DESC, candidate_id DESC) AS r
             FROM cand WHERE candidate_id IS NOT NULL) WHERE r = 1),
info0 AS (""" + PARSE_ARTIST_INFO_SQL.strip() + """),
info AS (SELECT mbid, birth_date, area_id, area_name FROM (
           SELECT *, row_number() OVER (PARTITION BY mbid ORDER BY area_name IS NULL, birth_date IS NULL,
                                        birth_date NULLS FIRST, area_id NULLS FIRST, area_name NULLS FIRST) AS r
           FROM info0) WHERE r = 1),
""" + _area_walk("SELECT DISTINCT area_id FROM info WHERE area_id IS NOT NULL").strip() + """,
incomplete AS (SELECT line_no, trim(name) AS nm FROM artists_raw
               WHERE name IS NOT NULL AND trim(name) <> '' AND ({lacks})),
fetched AS (
  SELECT i.line_no, f.birth_date AS f_birth_date, f.area_name AS f_birth_place, p.province AS f_province,
         p.region AS f_region, CASE WHEN p.country = 'Italy' THEN 'Italia' ELSE p.country END AS f_country
  FROM incomplete i JOIN chosen ch ON ch.artist_name = i.nm JOIN info f ON f.mbid = ch.candidate_id
  LEFT JOIN places p ON p.area_id = f.area_id
),
merged AS (
  SELECT a.line_no, a.name, {merged},
         CASE WHEN f.f_country = 'Italia' THEN 'Italiana' ELSE a.nationality END AS nationality,
         a.nationality AS old_nationality, {olds}
  FROM artists_raw a LEFT JOIN fetched f ON f.line_no = a.line_no
)""".format(lacks=" OR ".join(_lacks(f) for f in _PLACE_FIELDS),
            merged=", ".join(f"coalesce(f.f_{f}, a.{f}) AS {f}" for f in _PLACE_FIELDS),
            olds=", ".join(f"a.{f} AS old_{f}" for f in _PLACE_FIELDS))

MERGE_ENRICHMENT_SQL = "WITH RECURSIVE " + _MERGE_CTES + """
SELECT line_no, birth_date, birth_place, province, region, country, nationality,
       ({changed}) OR nationality IS DISTINCT FROM old_nationality AS updated
FROM merged
""".format(changed=" OR ".join(f"{f} IS DISTINCT FROM old_{f}" for f in _PLACE_FIELDS))

REPAIR_ARTIST_PLACES_SQL = "WITH RECURSIVE " + _MERGE_CTES + """,
o AS (SELECT lower(trim(name)) AS k, min((birth_place, province, region, country)) AS v
      FROM place_overrides GROUP BY 1)
SELECT m.line_no, m.name, m.birth_date,
       CASE WHEN o.k IS NOT NULL THEN o.v[1] ELSE m.birth_place END AS birth_place,
       CASE WHEN o.k IS NOT NULL THEN o.v[2] ELSE m.province END AS province,
       CASE WHEN o.k IS NOT NULL THEN o.v[3] ELSE m.region END AS region,
       CASE WHEN o.k IS NOT NULL THEN o.v[4] ELSE m.country END AS country,
       CASE WHEN o.k IS NOT NULL AND o.v[4] = 'Italia' THEN 'Italiana' ELSE m.nationality END AS nationality
FROM merged m LEFT JOIN o ON o.k = lower(trim(m.name))
"""

_MASTER_FIELDS = ["name", "gender", "birth_date", "birth_place", "nationality", "country", "region", "province"]

MERGE_ARTIST_RECORDS_SQL = f"""
WITH RECURSIVE keys AS (
  SELECT line_no, 'id ' || id_author AS key FROM artists_raw WHERE NOT {_BLANK.format(x='id_author')}
  UNION SELECT line_no, 'name ' || {name_key_sql('name')} FROM artists_raw WHERE {name_key_sql('name')} <> ''
),
reached AS (
  SELECT line_no, line_no AS other FROM artists_raw
  UNION SELECT r.line_no, k.line_no FROM reached r JOIN keys m ON m.line_no = r.other JOIN keys k ON k.key = m.key
),
firsts AS (SELECT line_no, min(other) AS first_line FROM reached GROUP BY line_no)
SELECT first_line, count(*) AS records,
       coalesce(list_sort(list(DISTINCT id_author) FILTER (NOT {_BLANK.format(x='id_author')})), []) AS source_ids,
       {', '.join(f"arg_max({f}, line_no) FILTER (NOT {_BLANK.format(x=f)}) AS {f}" for f in _MASTER_FIELDS)}
FROM artists_raw JOIN firsts USING (line_no) GROUP BY first_line
"""

EMERGING_ARTISTS_SQL = _KEPT_TIERS + """,
years AS (
  SELECT f.main_artist_id, f.year, sum(f.streams_1month) AS streams, count(*) AS tracks,
         count(*) FILTER (t.virality_tier IN ('Trending', 'Mainstream', 'Global Hit')) AS viral
  FROM fact f JOIN kept_tiers t ON t.track_no = f.fact_id
  WHERE f.main_artist_id IS NOT NULL AND f.year <> 0 GROUP BY ALL
),
spans AS (SELECT main_artist_id, max(year) AS last_year FROM years GROUP BY ALL HAVING count(*) > 1),
means AS (
  SELECT main_artist_id, last_year, sum(streams) FILTER (year = last_year) / sum(tracks) FILTER (year = last_year) AS recent_mean,
         sum(streams) FILTER (year < last_year) / sum(tracks) FILTER (year < last_year) AS earlier_mean,
         sum(viral) FILTER (year = last_year) AS viral_tracks
  FROM spans JOIN years USING (main_artist_id) GROUP BY ALL
)
SELECT a.artist_id, a.name, last_year, recent_mean, earlier_mean,
       CASE WHEN earlier_mean <> 0 THEN (recent_mean - earlier_mean) / earlier_mean END AS growth, viral_tracks
FROM means JOIN dim_artist_full a ON a.artist_id = main_artist_id
"""

_WORD = "[\\p{L}\\p{M}\\p{Nd}]"

LYRICS_STATISTICS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT 'it' AS kind, lower(unnest(swear_it_words)) AS word FROM tracks_raw
  UNION SELECT DISTINCT 'en', lower(unnest(swear_en_words)) FROM tracks_raw
),
words AS (SELECT rec_no, lyrics, regexp_extract_all(lyrics, '{_WORD}+') AS w FROM tracks_raw),
swears AS (
  SELECT rec_no, count(*) FILTER (kind = 'it') AS it, count(*) FILTER (kind = 'en') AS en
  FROM (SELECT rec_no, lower(unnest(w)) AS word FROM words) JOIN listed USING (word) GROUP BY rec_no
),
counted AS (
  SELECT rec_no, len(regexp_extract_all(lyrics, '{_WORD}[^\\r\\n]*')) AS n_sentences, len(w) AS n_tokens,
         length(array_to_string(w, '')) AS letters
  FROM words
)
SELECT c.rec_no, n_sentences, n_tokens, letters / nullif(n_tokens, 0) AS char_per_tok, n_tokens / nullif(n_sentences, 0) AS tokens_per_sentence,
       CASE WHEN n_tokens IS NOT NULL THEN coalesce(it, 0) END AS swear_it, CASE WHEN n_tokens IS NOT NULL THEN coalesce(en, 0) END AS swear_en
FROM counted c LEFT JOIN swears USING (rec_no)
"""
