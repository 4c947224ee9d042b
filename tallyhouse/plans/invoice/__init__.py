"""Invoice data model, source data quality checks and billing reports."""
