"""Batch jobs that write tables, models and exports. All jobs are safe to rerun."""
