"""Bronze, silver and gold models that transform the raw tables into a star schema."""
