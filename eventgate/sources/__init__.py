"""Sources: landed messages (batch or stream), exported lines, the catalogue."""

from .messages import (
    ARCHIVE_SCHEMA, CATALOGUE_SCHEMA, MESSAGE_SCHEMA, SUBSCRIPTION_SCHEMA, load_catalogue,
    read_archive_lines, read_catalogue, read_jsonl_files, read_messages, read_subscriptions,
)

__all__ = [
    "ARCHIVE_SCHEMA", "CATALOGUE_SCHEMA", "MESSAGE_SCHEMA", "SUBSCRIPTION_SCHEMA", "load_catalogue",
    "read_archive_lines", "read_catalogue", "read_jsonl_files", "read_messages", "read_subscriptions",
]
