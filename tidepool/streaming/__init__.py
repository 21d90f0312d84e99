"""Structured Streaming: landed-file ingestion and incremental mart refresh."""
