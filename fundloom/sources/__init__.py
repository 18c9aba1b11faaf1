"""Readers and writers for raw tables, CSV, price documents, the daily feed and persisted tables."""
