"""The warehouse layers, reports, quality rules and stored-table jobs."""
