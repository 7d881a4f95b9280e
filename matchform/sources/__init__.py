"""Scans of landed tables and JSON documents, and the typed ingest jobs."""
