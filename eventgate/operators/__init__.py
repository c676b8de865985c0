"""DataFrame -> DataFrame operators of the ingestion, batch and streaming alike."""

from .parse import decode_messages, parse_messages, with_document
from .project import cast_to_schema, project_fields
from .rules import (
    DISCARDING, RAISING, REASONS, check_event_name, check_event_timestamp, check_event_version,
    check_partition_date, derive_event_date, parse_partition_date, quality_gate,
)

__all__ = [
    "DISCARDING", "RAISING", "REASONS", "cast_to_schema", "check_event_name", "check_event_timestamp",
    "check_event_version", "check_partition_date", "decode_messages", "derive_event_date",
    "parse_messages", "parse_partition_date", "project_fields", "quality_gate", "with_document",
]
