"""Declarative data quality checks, load profiling and source feed audits."""
