"""Reusable DataFrame transformations for the warehouse, its data quality checks and its reports."""
