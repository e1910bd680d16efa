"""Pipeline jobs: extraction, the three warehouse layers, data quality checks and downstream analyses."""
