"""Materialized views that are updated incrementally as uploads arrive."""
