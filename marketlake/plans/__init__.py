"""End-to-end pipelines that chain loads, models and data quality checks."""
