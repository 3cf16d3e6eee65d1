"""Sources: the message topic, landed tables, and load for tests of the ingest."""

from ledgerflow.sources.load import repeated_messages
from ledgerflow.sources.tables import (
    committed_rows,
    landed_directory,
    load_table,
    read_files,
    read_table,
    spread,
)
from ledgerflow.sources.topic import kafka_options, read_topic, read_topic_table

__all__ = [
    "committed_rows",
    "kafka_options",
    "landed_directory",
    "load_table",
    "read_files",
    "read_table",
    "read_topic",
    "read_topic_table",
    "repeated_messages",
    "spread",
]
