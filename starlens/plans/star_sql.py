"""Reference SQL (DuckDB dialect) for the star and everything computed over it.

Each constant states, in plain SQL over the raw tables, what a job returns; the
tests run it in DuckDB and compare with the Spark job.  ``STAR_SQL`` is a
``WITH`` prelude of the star's tables that the other statements continue.
"""


def safe_int_sql(x: str, t: str = "INTEGER") -> str:
    """Text read as a number, truncated toward zero; NULL, junk or NaN gives 0."""
    return f"coalesce(TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS {t}), 0)"


def name_key_sql(x: str) -> str:
    """Name key: apostrophes, dots and hyphens, accents removed, spaces collapsed, lowercase."""
    s = f"replace(replace(replace({x}, '’', ''''), '‘', ''''), '`', '''')"
    s = f"replace(replace({s}, '.', ' '), '-', ' ')"
    s = f"lower(trim(regexp_replace(strip_accents({s}), '[\\s\\x1c-\\x1f]+', ' ', 'g')))"
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE {s} END"


def clean_date_sql(x: str) -> str:
    s = (f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}') THEN trim({x}) || '-01-01' "
         f"ELSE replace(trim({x}), '-00', '-01') END")
    return (f"CASE WHEN length({s}) >= 8 AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({s} AS DATE) END")


def season_sql(m: str) -> str:
    return (f"CASE WHEN {m} = 0 THEN 'Unknown' WHEN {m} IN (12, 1, 2) THEN 'Winter' WHEN {m} IN (3, 4, 5) "
            f"THEN 'Spring' WHEN {m} IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END")


def quarter_sql(m: str) -> str:
    return f"CASE WHEN {m} = 0 THEN 0 ELSE CAST(floor(({m} - 1) / 3.0) AS INTEGER) + 1 END"


def key_date_sql(y: str, m: str, d: str) -> str:
    mm = f"(CASE WHEN {m} > 0 THEN {m} ELSE 1 END)"
    dd = f"(CASE WHEN {d} > 0 THEN {d} ELSE 1 END)"
    return (f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {mm} <= 12 AND {dd} <= 31 "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {mm}, {dd}) AS DATE) END")


def render_list_sql(x: str) -> str:
    q = ("list_transform(coalesce({x}, []::VARCHAR[]), lambda e: CASE WHEN contains(e, '''') AND NOT contains(e, '\"') "
         "THEN '\"' || replace(e, '\\', '\\\\') || '\"' "
         "ELSE '''' || replace(replace(e, '\\', '\\\\'), '''', '\\''') || '''' END)").format(x=x)
    return f"'[' || array_to_string({q}, ', ') || ']'"


STAR_SQL = f"""
WITH
kept0 AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title, primary_artist ORDER BY rec_no) AS _rn FROM tracks_raw)
  WHERE _rn = 1
),
kept AS (
  SELECT *, printf('TR%06d', track_no) AS track_id,
         CAST(y * 10000 + m * 100 + d AS INTEGER) AS date_id
  FROM (
    SELECT *, row_number() OVER (ORDER BY rec_no) AS track_no,
           {safe_int_sql('year')} AS y, {safe_int_sql('month')} AS m, {safe_int_sql('day')} AS d
    FROM kept0)
),
named AS (
  SELECT *, {name_key_sql('name')} AS name_key FROM artists_raw WHERE name IS NOT NULL AND name <> ''
),
record_owner AS (
  SELECT name_key, max(line_no) AS owner_line FROM named
  WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key
),
feat_all AS (
  SELECT track_no, track_id, trim(u.nm) AS feat_name, u.pos
  FROM kept, LATERAL (
    SELECT unnest(string_split(coalesce(featured_artists, ''), ',')) AS nm,
           generate_subscripts(string_split(coalesce(featured_artists, ''), ','), 1) AS pos) u
),
feats AS (
  SELECT *, {name_key_sql('feat_name')} AS name_key FROM feat_all WHERE feat_name <> ''
),
named_ids AS (
  SELECT *, row_number() OVER (ORDER BY line_no) AS artist_id FROM named
),
feat_first AS (
  SELECT name_key, arg_min(feat_name, track_no * 100000 + pos) AS name, min(track_no * 100000 + pos) AS first_seen
  FROM feats WHERE name_key NOT IN (SELECT name_key FROM record_owner) GROUP BY name_key
),
feat_ids AS (
  SELECT name_key, name, (SELECT count(*) FROM named) + row_number() OVER (ORDER BY first_seen) AS artist_id
  FROM feat_first
),
dim_artist_full AS (
  SELECT artist_id, name, gender, {clean_date_sql('birth_date')} AS birth_date, birth_place, nationality,
         country, region, province, false AS from_tracks, name_key
  FROM named_ids
  UNION ALL
  SELECT artist_id, name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, name_key FROM feat_ids
),
id_map AS (
  SELECT id_author, arg_max(artist_id, line_no) AS artist_id FROM named_ids
  WHERE id_author IS NOT NULL AND id_author <> '' GROUP BY id_author
),
name_map AS (
  SELECT o.name_key, n.artist_id FROM record_owner o JOIN named_ids n ON n.line_no = o.owner_line
  UNION ALL SELECT name_key, artist_id FROM feat_ids
),
first_by_key AS (
  SELECT name_key, min(artist_id) AS artist_id FROM dim_artist_full GROUP BY name_key
),
main_artist AS (
  SELECT k.track_no, coalesce(i.artist_id, f.artist_id) AS main_artist_id
  FROM kept k LEFT JOIN id_map i ON k.id_artist = i.id_author
  LEFT JOIN first_by_key f ON {name_key_sql('k.primary_artist')} = f.name_key
),
bridge AS (
  SELECT track_id, artist_id, CASE WHEN min(prio) = 0 THEN 'Main' ELSE 'Featured' END AS role FROM (
    SELECT k.track_id, m.main_artist_id AS artist_id, 0 AS prio
    FROM main_artist m JOIN kept k USING (track_no) WHERE m.main_artist_id IS NOT NULL
    UNION ALL
    SELECT f.track_id, n.artist_id, 1 FROM feats f JOIN name_map n USING (name_key))
  GROUP BY track_id, artist_id
),
fact AS (
  SELECT k.track_no AS fact_id, k.track_id, CASE WHEN k.id_album <> '' THEN k.id_album END AS album_id,
         k.date_id, k.track_no AS sound_id, m.main_artist_id,
         {safe_int_sql('k.streams_1month', 'BIGINT')} AS streams_1month, k.popularity,
         CASE WHEN k.date_id = 0 THEN 0 ELSE k.y END AS year,
         CASE WHEN k.date_id = 0 THEN 0 ELSE k.m END AS month,
         CASE WHEN k.date_id = 0 THEN 'Unknown' ELSE {season_sql('k.m')} END AS season,
         k.mood_tag AS mood, coalesce(k.explicit, false) AS explicit, coalesce(k.n_tokens, 0.0) AS n_tokens
  FROM kept k LEFT JOIN main_artist m USING (track_no)
)
"""

DIM_TIME_SQL = STAR_SQL + f"""
SELECT date_id, {key_date_sql('y', 'm', 'd')} AS full_date, y AS year, m AS month, d AS day,
       {quarter_sql('m')} AS quarter, {season_sql('m')} AS season
FROM (SELECT date_id, arg_min(y, track_no) AS y, arg_min(m, track_no) AS m, arg_min(d, track_no) AS d
      FROM kept WHERE date_id <> 0 GROUP BY date_id)
UNION ALL SELECT 0, DATE '1900-01-01', 0, 0, 0, 0, 'Unknown'
"""

DIM_ARTIST_SQL = STAR_SQL + """
SELECT artist_id, name, gender, birth_date, country, region, province, from_tracks FROM dim_artist_full
"""

BRIDGE_TRACK_ARTIST_SQL = STAR_SQL + "SELECT track_id, artist_id, role FROM bridge"

DIM_ALBUM_SQL = STAR_SQL + f"""
SELECT id_album AS album_id, arg_min_null(album_name, rec_no) AS title,
       {clean_date_sql('arg_min_null(album_release_date, rec_no)')} AS release_date,
       arg_min_null(album_type, rec_no) AS album_type
FROM kept WHERE id_album IS NOT NULL AND id_album <> '' GROUP BY id_album
"""

DIM_SOUND_SQL = STAR_SQL + """
SELECT track_no AS sound_id, coalesce(bpm, 0.0) AS bpm, coalesce(rolloff, 0.0) AS rolloff,
       coalesce(flux, 0.0) AS flux, coalesce(rms, 0.0) AS rms, coalesce(flatness, 0.0) AS flatness,
       coalesce(spectral_complexity, 0.0) AS spectral_complexity, coalesce(pitch, 0.0) AS pitch,
       coalesce(loudness, 0.0) AS loudness, mood_tag AS mood
FROM kept
"""

DIM_TRACK_SQL = STAR_SQL + f"""
SELECT track_id, title, language, coalesce(explicit, false) AS explicit,
       {safe_int_sql('track_number')} AS track_number, coalesce(duration_ms, 0.0) AS duration_ms,
       {safe_int_sql('swear_it')} AS swear_it, {safe_int_sql('swear_en')} AS swear_en,
       coalesce(n_tokens, 0.0) AS n_tokens, {render_list_sql('swear_it_words')} AS swear_it_words,
       replace(replace(coalesce(lyrics, ''), chr(10), ' '), chr(13), '') AS lyrics
FROM kept
"""

ROLE_WEIGHTS_SQL = STAR_SQL + """
SELECT track_id, artist_id, track_id || ' - ' || CAST(artist_id AS VARCHAR) AS bridge_key, role,
       CAST(CASE role WHEN 'Main' THEN 0.8 WHEN 'Featured' THEN 0.2 ELSE 0 END AS DECIMAL(2,1)) AS weight
FROM bridge
"""

TRACK_ALBUM_DATES_SQL = STAR_SQL + f"""
, alb AS (SELECT id_album, {clean_date_sql('arg_min_null(album_release_date, rec_no)')} AS release_date
          FROM kept WHERE id_album IS NOT NULL AND id_album <> '' GROUP BY id_album)
SELECT k.track_id, k.date_id, a.release_date,
       CASE WHEN k.date_id <> 0 AND a.release_date IS NOT NULL THEN k.y = year(a.release_date) END AS agrees
FROM kept k LEFT JOIN alb a ON a.id_album = k.id_album AND k.id_album <> ''
"""

STRICT_ARTIST_LOOKUP_SQL = STAR_SQL + """
SELECT f.fact_id, f.main_artist_id, a.name AS main_artist_name
FROM fact f JOIN dim_artist_full a ON a.artist_id = f.main_artist_id
"""

CHECK_CONSTRAINTS_SQL = STAR_SQL + """
SELECT 'bridge_track_artist' AS table_name, 'duplicate_key' AS "check", 'track_id,artist_id' AS "column",
       track_id || ',' || artist_id AS value, count(*) AS n
FROM bridge GROUP BY track_id, artist_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_streams', 'orphan', 'main_artist_id', CAST(main_artist_id AS VARCHAR), count(*)
FROM fact WHERE main_artist_id IS NOT NULL AND main_artist_id NOT IN (SELECT artist_id FROM dim_artist_full)
GROUP BY main_artist_id
"""

UNMATCHED_FACT_KEYS_SQL = STAR_SQL + """
SELECT fact_id, 'main_artist_id' AS key_column, CAST(main_artist_id AS VARCHAR) AS value FROM fact
WHERE main_artist_id IS NOT NULL AND main_artist_id NOT IN (SELECT artist_id FROM dim_artist_full)
"""

# ---- reports ------------------------------------------------------------------------------------
SONGS_PER_ARTIST_YEAR_SQL = STAR_SQL + """
SELECT f.year, a.name, count(a.name) AS songs
FROM fact f JOIN bridge b USING (track_id) JOIN dim_artist_full a ON a.artist_id = b.artist_id
WHERE f.year <> 0 GROUP BY f.year, a.name ORDER BY year DESC, songs DESC, name
"""

_MAIN = "FROM fact f JOIN dim_artist_full a ON a.artist_id = f.main_artist_id"

SEASON_RATIO_SQL = STAR_SQL + f"""
SELECT region, winter_streams, summer_streams, winter_count, summer_count,
       CASE WHEN winter_count = 0 THEN 0.0 ELSE summer_count / winter_count END AS score_count_ratio,
       CASE WHEN winter_streams = 0 THEN 0.0 ELSE summer_streams / winter_streams END AS score_streams_ratio
FROM (SELECT a.region,
        CAST(sum(CASE WHEN season = 'Winter' THEN streams_1month ELSE 0 END) AS BIGINT) AS winter_streams,
        CAST(sum(CASE WHEN season = 'Summer' THEN streams_1month ELSE 0 END) AS BIGINT) AS summer_streams,
        count(*) FILTER (WHERE season = 'Winter') AS winter_count,
        count(*) FILTER (WHERE season = 'Summer') AS summer_count
      {_MAIN} GROUP BY a.region)
"""

REGION_MOOD_RATIO_SQL = STAR_SQL + f"""
, loc AS (SELECT f.mood, a.region, CAST(sum(f.streams_1month) AS BIGINT) AS streams_local {_MAIN}
          GROUP BY f.mood, a.region)
SELECT mood, region, streams_local, streams_tot_mood, streams_tot_mood - streams_local AS streams_others,
       CASE WHEN streams_tot_mood - streams_local = 0 THEN 0.0
            ELSE streams_local / (streams_tot_mood - streams_local) END AS ratio
FROM (SELECT *, CAST(sum(streams_local) OVER (PARTITION BY mood) AS BIGINT) AS streams_tot_mood FROM loc)
"""

_BASELINE = """
baseline AS (
  SELECT avg(s / n) AS baseline FROM (
    SELECT main_artist_id, arg_min(s, date_id) AS s, arg_min(n, date_id) AS n FROM (
      SELECT main_artist_id, date_id, sum(streams_1month) AS s, count(*) AS n FROM fact WHERE year <> 0
      GROUP BY main_artist_id, date_id)
    GROUP BY main_artist_id)
)"""

DEBUT_BASELINE_SQL = STAR_SQL + "," + _BASELINE + "\nSELECT baseline FROM baseline"

_FLAGS = _BASELINE + """,
stats AS (
  SELECT main_artist_id, count(*) AS n, sum(CAST(streams_1month AS HUGEINT)) AS sx,
         sum(CAST(streams_1month AS HUGEINT) * streams_1month) AS sxx
  FROM fact GROUP BY main_artist_id
),
flags AS (
  SELECT f.fact_id, f.track_id, f.main_artist_id,
         CASE WHEN s.n = 1 THEN coalesce(f.streams_1month > (SELECT baseline FROM baseline), false)
              ELSE (s.n * f.streams_1month - s.sx) > 0
                   AND (s.n * f.streams_1month - s.sx) * (s.n * f.streams_1month - s.sx) > s.n * s.sxx - s.sx * s.sx
         END AS trend,
         CASE WHEN s.n = 1 THEN false
              ELSE (s.n * f.streams_1month - s.sx) < 0
                   AND (s.n * f.streams_1month - s.sx) * (s.n * f.streams_1month - s.sx) > s.n * s.sxx - s.sx * s.sx
         END AS flop
  FROM fact f JOIN stats s ON f.main_artist_id IS NOT DISTINCT FROM s.main_artist_id
)"""

TRENDING_MAIN_SQL = STAR_SQL + "," + _FLAGS + """
SELECT g.main_artist_id, a.name AS main_artist_name, 100.0 * t / n AS trending_percentage,
       (t - fl) / n AS trending_factor
FROM (SELECT main_artist_id, count(*) AS n, count(*) FILTER (WHERE trend) AS t, count(*) FILTER (WHERE flop) AS fl
      FROM flags WHERE main_artist_id IS NOT NULL GROUP BY main_artist_id) g
LEFT JOIN dim_artist_full a ON a.artist_id = g.main_artist_id
"""

TRENDING_FEATURED_SQL = STAR_SQL + "," + _FLAGS + """
SELECT g.artist_id AS feat_artist_id, a.name AS feat_artist_name, 100.0 * t / n AS trending_percentage,
       (t - fl) / n AS trending_factor
FROM (SELECT b.artist_id, count(*) AS n, count(*) FILTER (WHERE trend) AS t, count(*) FILTER (WHERE flop) AS fl
      FROM flags JOIN bridge b USING (track_id) WHERE b.role = 'Featured' GROUP BY b.artist_id) g
LEFT JOIN dim_artist_full a ON a.artist_id = g.artist_id
"""


def _round_div(a: str, b: str) -> str:
    """round(a / b) half away from zero in integers; NULL when b is 0."""
    return (f"CASE WHEN ({b}) <> 0 THEN sign(({a})) * sign(({b})) * "
            f"((2 * abs(({a})) + abs(({b}))) // (2 * abs(({b})))) END")


COLLABORATION_LIFT_SQL = STAR_SQL + f"""
, credits AS (SELECT track_id, count(*) AS c FROM bridge GROUP BY track_id),
t AS (SELECT f.mood, f.main_artist_id, CAST(f.streams_1month AS HUGEINT) AS s,
             CASE WHEN c.c > 1 THEN 'Feat' ELSE 'Solo' END AS typ
      FROM fact f JOIN credits c USING (track_id)),
pa AS (SELECT mood, main_artist_id, sum(s) AS sa, count(*) AS na FROM t GROUP BY mood, main_artist_id),
pm AS (SELECT mood, sum(s) AS sm, count(*) AS nm FROM t GROUP BY mood),
st AS (SELECT pa.mood, pa.main_artist_id, CASE WHEN sa * nm > sm * na THEN 'Strong' ELSE 'Weak' END AS artist_status
       FROM pa JOIN pm ON pa.mood IS NOT DISTINCT FROM pm.mood),
g AS (SELECT t.mood, st.artist_status,
             sum(s) FILTER (WHERE typ = 'Solo') AS ss, count(*) FILTER (WHERE typ = 'Solo') AS ns,
             sum(s) FILTER (WHERE typ = 'Feat') AS sf, count(*) FILTER (WHERE typ = 'Feat') AS nf
      FROM t JOIN st ON t.mood IS NOT DISTINCT FROM st.mood AND t.main_artist_id IS NOT DISTINCT FROM st.main_artist_id
      GROUP BY t.mood, st.artist_status HAVING ns > 0 AND nf > 0),
r AS (SELECT mood, artist_status, CAST({_round_div('ss', 'ns')} AS BIGINT) AS avg_solo,
             CAST({_round_div('sf', 'nf')} AS BIGINT) AS avg_feat FROM g)
SELECT mood, artist_status, avg_solo, avg_feat,
       CAST({_round_div('(avg_feat - avg_solo) * 100', 'avg_solo')} AS BIGINT) AS collaboration_lift
FROM r
"""

# ---- cube ---------------------------------------------------------------------------------------
CUBE_MANY_TO_MANY_SQL = STAR_SQL + """
SELECT b.artist_id, b.role, CAST(sum(f.streams_1month) AS BIGINT) AS streams, count(DISTINCT f.fact_id) AS facts
FROM bridge b JOIN fact f USING (track_id) GROUP BY b.artist_id, b.role
"""

TOP_MOOD_SQL = STAR_SQL + """
SELECT year, mood AS top_mood, spt AS streams_per_track FROM (
  SELECT year, mood, spt, row_number() OVER (PARTITION BY year ORDER BY spt DESC, mood) AS r FROM (
    SELECT year, mood, sum(streams_1month) / count(*) AS spt FROM fact WHERE mood IS NOT NULL GROUP BY year, mood))
WHERE r = 1
"""

AVG_WORDS_SQL = STAR_SQL + """
SELECT mood, avg(n_tokens) AS avg_words FROM (SELECT DISTINCT mood, track_id, n_tokens FROM fact) GROUP BY mood
"""

MONTHLY_GEO_STREAMS_SQL = STAR_SQL + """
, g AS (SELECT f.month,
               CASE WHEN a.country IS NULL OR trim(a.country) = '' THEN 'Unknown' ELSE a.country END AS country,
               CASE WHEN a.region IS NULL OR trim(a.region) = '' THEN 'Unknown' ELSE a.region END AS region,
               f.streams_1month
        FROM fact f LEFT JOIN dim_artist_full a ON a.artist_id = f.main_artist_id)
SELECT month, country, region, CAST(sum(streams_1month) AS BIGINT) AS streams FROM g
WHERE region <> 'Unknown' GROUP BY month, country, region
UNION ALL
SELECT month, country, NULL, CAST(sum(streams_1month) AS BIGINT) FROM g
WHERE country <> 'Unknown' GROUP BY month, country
"""

WEIGHTED_YEAR_SHARE_SQL = STAR_SQL + """
, w AS (SELECT b.artist_id, f.year,
               sum(CAST(f.streams_1month AS DECIMAL(20,0))
                   * CASE b.role WHEN 'Main' THEN 0.8 WHEN 'Featured' THEN 0.2 ELSE 0 END) AS w
        FROM fact f JOIN bridge b USING (track_id) WHERE f.year <> 0 GROUP BY b.artist_id, f.year),
tot AS (SELECT year, sum(w) AS t FROM w GROUP BY year)
SELECT w.artist_id, w.year, CAST(w.w AS DOUBLE) AS weighted_streams,
       CAST(CASE WHEN t <> 0 THEN w.w / t END AS DOUBLE) AS share
FROM w JOIN tot USING (year) WHERE w.w > 0
UNION ALL
SELECT NULL, year, CAST(t AS DOUBLE), CAST(CASE WHEN t <> 0 THEN t / t END AS DOUBLE) FROM tot
"""

MOOD_YOY_SQL = STAR_SQL + """
, yrs AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year, lead(year) OVER (ORDER BY year) AS next_year
          FROM (SELECT DISTINCT year FROM fact WHERE year <> 0)),
s AS (SELECT mood, year, CAST(sum(streams_1month) AS BIGINT) AS streams FROM fact WHERE year <> 0 GROUP BY mood, year),
keys AS (SELECT mood, year FROM s UNION SELECT s.mood, y.next_year FROM s JOIN yrs y USING (year)
         WHERE y.next_year IS NOT NULL)
SELECT k.mood, k.year, c.streams, p.streams AS previous,
       CASE WHEN p.streams IS NULL OR p.streams = 0 THEN NULL
            ELSE (coalesce(c.streams, 0) - p.streams) / p.streams END AS change
FROM keys k JOIN yrs y USING (year)
LEFT JOIN s c ON c.mood IS NOT DISTINCT FROM k.mood AND c.year = k.year
LEFT JOIN s p ON p.mood IS NOT DISTINCT FROM k.mood AND p.year = y.prev_year
"""

CUBE_ROLLUP_SQL = STAR_SQL + """
, t AS (SELECT f.*, a.country, a.region, a.province, a.birth_place, k.y, k.m, k.d
        FROM fact f LEFT JOIN dim_artist_full a ON a.artist_id = f.main_artist_id
        JOIN kept k ON k.track_no = f.fact_id)
SELECT 'time' AS hierarchy, 4 - CAST(grouping(l1) + grouping(l2) + grouping(l3) + grouping(l4) AS INTEGER) AS level,
       CAST(l1 AS VARCHAR) AS m1, CAST(l2 AS VARCHAR) AS m2, CAST(l3 AS VARCHAR) AS m3, CAST(l4 AS VARCHAR) AS m4,
       CAST(sum(streams_1month) AS BIGINT) AS streams, count(*) AS facts
FROM (SELECT year AS l1, CASE WHEN date_id = 0 THEN 0 ELSE quarter_of END AS l2, month AS l3,
             CASE WHEN date_id = 0 THEN 0 ELSE d END AS l4, streams_1month
      FROM (SELECT *, CASE WHEN m = 0 THEN 0 ELSE CAST(floor((m - 1) / 3.0) AS INTEGER) + 1 END AS quarter_of FROM t))
GROUP BY ROLLUP (l1, l2, l3, l4)
UNION ALL
SELECT 'place', 4 - CAST(grouping(country) + grouping(region) + grouping(province) + grouping(birth_place) AS INTEGER),
       country, region, province, birth_place, CAST(sum(streams_1month) AS BIGINT), count(*)
FROM t GROUP BY ROLLUP (country, region, province, birth_place)
"""

CUBE_MEASURES_SQL = STAR_SQL + """
, credits AS (SELECT track_id, count(*) AS c FROM bridge GROUP BY track_id)
SELECT to_json([CAST(f.year AS VARCHAR), f.mood, a.country])::VARCHAR AS cell,
       CAST(sum(f.streams_1month) AS BIGINT) AS streams, count(*) AS facts, max(f.popularity) AS max_popularity,
       CAST(coalesce(sum(c.c), 0) AS BIGINT) AS credits, count(DISTINCT a.nationality) AS nationalities
FROM fact f LEFT JOIN dim_artist_full a ON a.artist_id = f.main_artist_id
LEFT JOIN credits c USING (track_id)
GROUP BY f.year, f.mood, a.country
"""

ARTIST_CAREER_SPAN_SQL = STAR_SQL + """
SELECT f.main_artist_id, a.name, min(f.date_id) AS first_date_id, max(f.date_id) AS last_date_id,
       min(f.year) AS first_year, max(f.year) AS last_year, max(f.year) - min(f.year) + 1 AS active_years,
       count(*) AS dated_tracks, CAST(sum(f.streams_1month) AS BIGINT) AS streams
FROM fact f JOIN dim_artist_full a ON a.artist_id = f.main_artist_id
WHERE f.year <> 0 GROUP BY f.main_artist_id, a.name
"""

MOOD_TRANSITION_SQL = STAR_SQL + """
, pairs AS (
  SELECT mood,
         lead(mood) OVER (PARTITION BY main_artist_id ORDER BY date_id, fact_id) AS next_mood,
         lead(fact_id) OVER (PARTITION BY main_artist_id ORDER BY date_id, fact_id) AS next_fact
  FROM fact WHERE year <> 0 AND main_artist_id IS NOT NULL)
SELECT mood, next_mood, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY mood) AS share
FROM pairs WHERE next_fact IS NOT NULL GROUP BY mood, next_mood
"""

REGIONAL_REACH_SQL = STAR_SQL + """
, links AS (
  SELECT DISTINCT am.region, b.track_id, b.artist_id, af.region AS feat_region
  FROM fact f JOIN dim_artist_full am ON am.artist_id = f.main_artist_id
  JOIN bridge b ON b.track_id = f.track_id AND b.role = 'Featured'
  JOIN dim_artist_full af ON af.artist_id = b.artist_id
  WHERE am.region IS NOT NULL AND af.region IS NOT NULL AND af.region <> am.region)
SELECT region, count(DISTINCT (track_id, artist_id)) AS featured_links, count(DISTINCT artist_id) AS collaborators,
       count(DISTINCT feat_region) AS collaborator_regions
FROM links GROUP BY region
"""
