"""Queries on landed provider responses and the backfill."""
