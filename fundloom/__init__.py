"""Spark jobs that ingest, clean, warehouse and analyse investment-fund data."""
