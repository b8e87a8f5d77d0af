"""Incremental ingestion of the transfer log with Structured Streaming."""

from ebbtide.streaming.ingest import start_ingest, transfer_stream

__all__ = ["start_ingest", "transfer_stream"]
