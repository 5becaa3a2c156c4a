"""Structured Streaming forms of the freshness view, the ingest and the incremental load."""
