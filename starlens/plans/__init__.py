"""Plans over the warehouse: star build, reports, cube queries, whole runs."""
