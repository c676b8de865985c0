"""Sinks for accepted rows and rejected messages."""

from .tables import REJECTS_SCHEMA, append_rejects, append_table, read_rejects, read_table, replace_partition

__all__ = ["REJECTS_SCHEMA", "append_rejects", "append_table", "read_rejects", "read_table", "replace_partition"]
