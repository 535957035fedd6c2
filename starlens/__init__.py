"""starlens: a Spark-native music-catalogue warehouse.

Raw scraped track records and artist records are profiled, deduplicated,
enriched from stored service answers, imputed and clustered, turned into a
star schema with a many-to-many artist bridge, and reported on with
seasonal ratios, regional shares, trend detection, collaboration lift,
hierarchy rollups, weighted attribution and year-over-year change.

Every operator is a plain function over DataFrames so that Catalyst plans the
work and Spark runs it at any scale.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
