"""DataFrame operators: ordering and ids, joins, relational helpers, profiling, enrichment, clustering."""
