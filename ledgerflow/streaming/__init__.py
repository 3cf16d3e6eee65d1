"""Structured Streaming: sinks, the ingest and the live mirror."""

from ledgerflow.streaming.ingest import run_ingest, run_ingest_with_quarantine
from ledgerflow.streaming.mirror import landed_files, mirror_from_events, mirror_table, mirrored_rows
from ledgerflow.streaming.sinks import SinkInUseError, as_messages, run_to_end, write_table_stream, write_topic

__all__ = [
    "SinkInUseError",
    "as_messages",
    "landed_files",
    "mirror_from_events",
    "mirrored_rows",
    "run_ingest",
    "run_ingest_with_quarantine",
    "run_to_end",
    "write_table_stream",
    "write_topic",
]
