"""Event schemas: the catalogue's field lists as Spark types, plus the naming rules.

A catalogue maps a schema key such as ``sale_complete_v1`` to an ordered list of
``{name, type}`` entries.  A schema is an argument to every operator, so nothing is
generated per schema: the same column expressions serve every key.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Declared type names of the catalogue and the Spark type each is stored as.
# INTEGER and FLOAT are 64-bit here, unlike the 32-bit types of the same names in Spark DDL.
DECLARED_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}

# The four envelope fields every event schema must declare, and their usual types.
ENVELOPE_TYPES = {"event_timestamp": "TIMESTAMP", "event_name": "STRING", "event_version": "INTEGER", "date": "DATE"}
ENVELOPE = tuple(ENVELOPE_TYPES)

# Job names are this prefix, the key with hyphens for underscores, and this suffix.
JOB_PREFIX = "ingest-"
JOB_SUFFIX = "-to-bigquery"
SUBSCRIPTION_SUFFIX = "_subscription"

# Problems found by validation, in the order they are checked.
PROBLEMS = ("empty_schema", "missing_envelope", "duplicate_field", "unknown_type")


class InvalidSchema(ValueError):
    """Raised before any work starts when a schema cannot be ingested."""


@dataclass(frozen=True)
class Field:
    name: str
    type: str

    @property
    def spark_type(self) -> T.DataType:
        return DECLARED_TYPES[self.type]


@dataclass(frozen=True)
class Schema:
    """One catalogue entry: a schema key and its ordered fields."""

    key: str
    fields: tuple[Field, ...]

    @classmethod
    def of(cls, key: str, fields) -> "Schema":
        """Build from ``[(name, type), ...]`` or ``[{"name":..., "type":...}, ...]`` or Rows."""
        out = []
        for f in fields:
            if isinstance(f, Field):
                out.append(f)
            elif isinstance(f, dict):
                out.append(Field(f["name"], f["type"]))
            elif hasattr(f, "asDict"):
                d = f.asDict()
                out.append(Field(d["name"], d["type"]))
            else:
                name, typ = f
                out.append(Field(name, typ))
        return cls(key, tuple(out))

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def problem(self) -> str | None:
        """First problem that makes the schema unusable, or None."""
        names = self.names
        if not names:
            return "empty_schema"
        if any(e not in names for e in ENVELOPE):
            return "missing_envelope"
        if len(set(names)) != len(names):
            return "duplicate_field"
        if any(f.type not in DECLARED_TYPES for f in self.fields):
            return "unknown_type"
        return None

    def require_valid(self) -> "Schema":
        p = self.problem()
        if p is not None:
            raise InvalidSchema(f"schema {self.key!r} cannot be ingested: {p}")
        return self

    def struct(self) -> T.StructType:
        """Spark schema of the accepted rows: every declared field, nullable, in order."""
        self.require_valid()
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def event(self) -> str:
        return event_of(self.key)

    @property
    def version(self) -> int | None:
        return version_of(self.key)

    @property
    def default_subscription(self) -> str:
        return default_subscription(self.key)

    @property
    def job_name(self) -> str:
        return job_name(self.key)

    @property
    def table_name(self) -> str:
        return self.key


def event_of(key: str) -> str:
    """The event part of a key: everything before its last underscore."""
    return key.rpartition("_")[0]


def version_of(key: str) -> int | None:
    """The number after the key's final ``_v``, if there is one."""
    m = re.search(r"_v([0-9]+)$", key)
    return int(m.group(1)) if m else None


def default_subscription(key: str) -> str:
    """Key up to its last underscore, plus ``_subscription``."""
    return event_of(key) + SUBSCRIPTION_SUFFIX


def job_name(key: str) -> str:
    return JOB_PREFIX + key.replace("_", "-") + JOB_SUFFIX
