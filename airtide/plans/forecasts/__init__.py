"""Queries that generate, publish and evaluate forecasts."""
