"""Labelled bands over numeric measures, and display labels of the warehouse.

All bands are built on :func:`band`, which takes ordered (bound, inclusive,
label) steps so that each threshold states whether it is ``<`` or ``<=``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c, steps: Sequence[tuple[float, bool, str]], top: str, unknown: str = "Unknown") -> Column:
    """Label ``c`` by the first step whose upper bound it stays under (``<=`` when inclusive).

    ``steps`` are ``(upper_bound, inclusive, label)`` in increasing order; values above all of
    them get ``top``; NULL gets ``unknown``.
    """
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(unknown))
    for bound, inclusive, label in steps:
        expr = expr.when(x <= bound if inclusive else x < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def band_at_least(c, floors: Sequence[tuple[float, str]], bottom: str, unknown: str = "Unknown") -> Column:
    """Label by the first ``(floor, label)`` with ``c >= floor`` (floors in decreasing order)."""
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(unknown))
    for floor, label in floors:
        expr = expr.when(x >= floor, F.lit(label))
    return expr.otherwise(F.lit(bottom))


# Video popularity tiers by view count, highest floor first.
VIRALITY_FLOORS = [
    (50_000_000, "Global Hit"),
    (10_000_000, "Mainstream"),
    (1_000_000, "Trending"),
    (100_000, "Emerging"),
]


def virality_tier(view_count) -> Column:
    """'Global Hit' / 'Mainstream' / 'Trending' / 'Emerging' / 'Niche'; no view count gives 'Unknown'."""
    return band_at_least(view_count, VIRALITY_FLOORS, "Niche")


# Swear-word count bands: 0, 1-3, 4-15, more.
VULGARITY_STEPS = [(0, True, "Clean (0)"), (3, True, "Low (1-3)"), (15, True, "High (4-15)")]
VULGARITY_TOP = "Extreme (>15)"
# Lyric length bands by token count.
LYRICAL_DENSITY_STEPS = [(100, False, "Instrumental/Minimal (<100)"), (370, False, "Short Lyrical"),
                         (615, False, "Standard Pop")]
LYRICAL_DENSITY_TOP = "Verbose Rap (>615)"
# Word length bands by characters per token.
VOCABULARY_STEPS = [(3.8, False, "Simple Words"), (4.2, True, "Average")]
VOCABULARY_TOP = "Complex Words"
# Sentence flow bands by tokens per clause.
SENTENCE_FLOW_STEPS = [(5, False, "Fragmented/Short"), (10, True, "Standard Flow")]
SENTENCE_FLOW_TOP = "Dense/Long Sentences"
# Track length bands in milliseconds.
DURATION_STEPS = [(150_000, False, "Short (< 2:30)"), (270_000, False, "Radio Standard")]
DURATION_TOP = "Long/Extended (> 4:30)"


def vulgarity_band(count) -> Column:
    return band(count, VULGARITY_STEPS, VULGARITY_TOP)


def lyrical_density(n_tokens) -> Column:
    return band(n_tokens, LYRICAL_DENSITY_STEPS, LYRICAL_DENSITY_TOP)


def vocabulary_band(char_per_tok) -> Column:
    return band(char_per_tok, VOCABULARY_STEPS, VOCABULARY_TOP)


def sentence_flow(avg_token_per_clause) -> Column:
    return band(avg_token_per_clause, SENTENCE_FLOW_STEPS, SENTENCE_FLOW_TOP)


def duration_band(duration_ms) -> Column:
    return band(duration_ms, DURATION_STEPS, DURATION_TOP)


# Credit weights of bridge roles.
ROLE_WEIGHTS = {"Main": "0.8", "Featured": "0.2"}


def role_weight(role) -> Column:
    """Main 0.8, Featured 0.2, any other role 0, as decimal(2,1)."""
    r = _col(role)
    expr = None
    for name, weight in ROLE_WEIGHTS.items():
        lit = F.lit(weight).cast("decimal(2,1)")
        expr = F.when(r == name, lit) if expr is None else expr.when(r == name, lit)
    return expr.otherwise(F.lit("0").cast("decimal(2,1)"))


def bridge_key(track_id, artist_id) -> Column:
    """Display key of a bridge row: ``<track_id> - <artist_id>``."""
    return F.concat_ws(" - ", _col(track_id).cast("string"), _col(artist_id).cast("string"))


def unknown_label(c, label: str = "Unknown") -> Column:
    """NULL or blank text shows as ``label``."""
    return F.when(_col(c).isNull() | (F.trim(_col(c)) == ""), F.lit(label)).otherwise(_col(c))


def geo_labels(country, region, province, place, home_country: str = "Italy"):
    """Display labels of the four place levels, filling a blank level from the nearest known one.

    A blank birth place becomes 'Unknown (<province>)', else 'Unknown (<region>)', else
    'Unknown (<home>)' when the country is the home country, else the country, else 'Unknown';
    a blank province likewise from the region; a blank region from the country; a blank country is
    'Unknown'.  Returns (country_label, region_label, province_label, place_label).
    """
    def known(c):
        return F.when(F.trim(_col(c)) != "", _col(c))

    k_country, k_region, k_province, k_place = known(country), known(region), known(province), known(place)
    from_country = F.when(k_country == home_country, F.lit(f"Unknown ({home_country})")).otherwise(
        F.coalesce(k_country, F.lit("Unknown")))
    region_fallback = F.coalesce(F.concat(F.lit("Unknown ("), k_region, F.lit(")")), from_country)
    province_fallback = F.coalesce(F.concat(F.lit("Unknown ("), k_province, F.lit(")")), region_fallback)
    country_label = F.coalesce(k_country, F.lit("Unknown"))
    region_label = F.coalesce(k_region, from_country)
    province_label = F.coalesce(k_province, region_fallback)
    place_label = F.coalesce(k_place, province_fallback)
    return country_label, region_label, province_label, place_label
