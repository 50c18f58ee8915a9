"""Maintenance jobs, lookups and data quality checks for the events table and its change feed."""
