"""eventgate: schema-driven event ingestion on Apache Spark."""

from .operators import quality_gate
from .plans.ingest import Ingested, ingest
from .schema import Field, InvalidSchema, Schema
from .session import configure
from .sinks import append_rejects, append_table, read_rejects, read_table, replace_partition
from .sources import read_messages

__all__ = [
    "Field", "Ingested", "InvalidSchema", "Schema", "append_rejects", "append_table", "configure", "ingest",
    "quality_gate", "read_messages", "read_rejects", "read_table", "replace_partition",
]
