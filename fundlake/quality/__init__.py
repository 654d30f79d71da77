"""Data-quality operators. Each returns a DataFrame of violations or of
per-rule statuses, computed with one aggregation per table where possible."""
