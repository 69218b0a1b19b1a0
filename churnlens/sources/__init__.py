"""Readers, ingest jobs, incremental loads and sinks."""
