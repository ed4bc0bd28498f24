"""Declared schemas, extract loading, delimited-text scans and sinks, and CSV ingest."""
