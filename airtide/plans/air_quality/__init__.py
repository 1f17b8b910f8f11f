"""Queries on the observed Air Quality Index."""
