"""Report validation, reconciliation and data quality checks."""
