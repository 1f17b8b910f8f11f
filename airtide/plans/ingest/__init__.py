"""Queries that load and validate the feature table and the CSV history."""
