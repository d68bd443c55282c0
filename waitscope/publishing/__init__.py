"""Outputs for downstream consumers: CSV reports, dashboard datasets and SQL views."""
