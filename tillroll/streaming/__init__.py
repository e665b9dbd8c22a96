"""Incremental ingest of new purchase-line files with Structured Streaming."""

__all__ = [
]
