"""Read-only reports on ingest health, observed air quality, model inputs and forecast quality."""
