"""Readers for landed feeds and CSV files, and the tables and exports that jobs write."""
