"""Queries that profile, resample and repair the readings."""
