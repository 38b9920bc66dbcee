"""Column expressions for money, dates, order statuses and fitted models."""
