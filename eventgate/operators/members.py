"""Per-schema view of a parsed message: its declared members and their rule inputs.

``Evaluation.prepare`` adds the intermediate columns in stages, each fenced so that
every expression runs once per row: member values, their JSON types, then the typed
candidates and rule inputs.  The verdict and the outputs then only read columns.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_of_epoch_seconds, epoch_seconds_floor, strict_iso_date
from ..functions.json import Member, is_object_text, member_path
from ..functions.types import candidate
from ..schema import Schema
from .parse import DOC, TEXT, fence



def names_where(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order.

    Built with ``array_remove`` rather than a lambda, so it stays in generated code.
    Names are never empty, so the empty string marks the dropped entries.
    """
    return F.array_remove(F.array(*[F.when(c, F.lit(n)).otherwise(F.lit("")) for n, c in flags]), "")


def any_of(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


class Evaluation:
    """Column expressions for one schema over the document columns of ``with_document``."""

    def __init__(self, schema: Schema, tz: str = "UTC"):
        schema.require_valid()
        self.schema = schema
        self.tz = tz
        self.fields = list(schema.fields)
        self._idx = {f.name: i for i, f in enumerate(self.fields)}
        # Intermediate columns are named per schema and zone, so several evaluations
        # can share one parsed frame.
        digest = hashlib.sha1(f"{schema.key}|{tz}|{schema.fields}".encode()).hexdigest()[:10]
        self.prefix = f"__eg_{digest}_"
        text = F.col(TEXT)
        # Epoch seconds are read as decimals once per TIMESTAMP member (a costly conversion).
        self._timestamps = [i for i, f in enumerate(self.fields) if f.type == "TIMESTAMP"]
        self.members = {
            f.name: Member(f.name, self._c(f"m{i}"), self._c(f"k{i}"), text,
                           self._c(f"d{i}") if i in self._timestamps else None,
                           self._c(f"l{i}") if i in self._timestamps else None)
            for i, f in enumerate(self.fields)
        }
        self.is_object = self._c("obj")

    def __getitem__(self, name: str) -> Member:
        return self.members[name]

    def _n(self, name: str) -> str:
        return self.prefix + name

    def _c(self, name: str) -> Column:
        return F.col(self.prefix + name)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the staged intermediate columns (once; later calls return ``df``)."""
        n = self._n
        if n("ready") in df.columns:
            return df
        text, doc = F.col(TEXT), F.col(DOC)
        stage = {n("obj"): text.isNotNull() & doc.isNotNull() & is_object_text(text)}
        for i, f in enumerate(self.fields):
            stage[n(f"m{i}")] = F.variant_get(doc, member_path(f.name), "variant")
        df = fence(df, **stage)
        df = fence(df, **{n(f"k{i}"): F.schema_of_variant(self._c(f"m{i}")) for i in range(len(self.fields))})
        # How numbers are written is looked up only where their types leave it open.
        plain = {i: Member(self.fields[i].name, self._c(f"m{i}"), self._c(f"k{i}"), text) for i in self._timestamps}
        df = fence(df, **{n(f"l{i}"): F.when(m.is_ambiguous, m.literal()) for i, m in plain.items()})
        raw = {i: Member(m.name, m.value, m.kind, text, literal=self._c(f"l{i}")) for i, m in plain.items()}
        df = fence(df, **{n(f"d{i}"): raw[i].as_decimal() for i in self._timestamps})
        stage = {}
        for i, f in enumerate(self.fields):
            stage[n(f"t{i}")] = candidate(self.members[f.name], f.type, true_is_one=(f.name == "event_version"))
        stage[n("tsfloat")] = F.coalesce(self.members["event_timestamp"].is_fraction_literal, F.lit(False))
        stage[n("verok")] = F.coalesce(self._version_ok(), F.lit(False))
        stage[n("pdate")] = self._partition_date()
        stage[n("esecs")] = self._event_seconds()
        df = fence(df, **stage)
        return fence(df, **{n("edate"): day_of_epoch_seconds(self._c("esecs"), self.tz), n("ready"): F.lit(True)})

    # -- projection -----------------------------------------------------------------
    def missing(self) -> Column:
        """Declared names absent from the object, in declared order."""
        return names_where([(n, m.absent) for n, m in self.members.items()])

    def any_missing(self) -> Column:
        return any_of([m.absent for m in self.members.values()])

    # -- casting --------------------------------------------------------------------
    def value(self, name: str) -> Column:
        return self._c(f"t{self._idx[name]}")

    def fits(self, name: str) -> Column:
        return self.members[name].is_null | self.value(name).isNotNull()

    def mismatch(self) -> Column:
        """Declared names whose non-null value does not fit the declared type, in order."""
        return names_where([(f.name, ~self.fits(f.name)) for f in self.fields])

    def any_mismatch(self) -> Column:
        return any_of([~self.fits(f.name) for f in self.fields])

    def typed_columns(self) -> list[Column]:
        return [self.value(f.name).cast(f.spark_type).alias(f.name) for f in self.fields]

    # -- rules ----------------------------------------------------------------------
    def _version_ok(self) -> Column:
        v = self["event_version"]
        at_least_one = F.try_variant_get(v.value, "$", "double") >= F.lit(1.0)
        return (v.is_integer_literal & at_least_one) | (v.is_boolean & v.as_boolean())

    def _partition_date(self) -> Column:
        d = self["date"]
        return F.when(d.is_string, strict_iso_date(d.as_string()))

    def _event_seconds(self) -> Column:
        ts = self["event_timestamp"]
        return F.when(ts.is_number, epoch_seconds_floor(ts.as_decimal()))

    def timestamp_is_float(self) -> Column:
        return self._c("tsfloat")

    def name_is_string(self) -> Column:
        return self["event_name"].is_string

    def version_ok(self) -> Column:
        return self._c("verok")

    def partition_date(self) -> Column:
        return self._c("pdate")

    def event_date(self) -> Column:
        return self._c("edate")

    def reason(self) -> Column:
        """First failed rule, in the fixed order, or NULL when the message is accepted."""
        text, doc = F.col(TEXT), F.col(DOC)
        pdate, edate = self.partition_date(), self.event_date()
        return (
            F.when(text.isNull(), F.lit("invalid_utf8"))
            .when(doc.isNull(), F.lit("malformed_json"))
            .when(~self.is_object, F.lit("not_an_object"))
            .when(self.any_missing(), F.lit("missing_field"))
            .when(~self.timestamp_is_float(), F.lit("timestamp_not_float"))
            .when(~self.name_is_string(), F.lit("name_not_string"))
            .when(~self.version_ok(), F.lit("bad_version"))
            .when(pdate.isNull(), F.lit("bad_date"))
            .when(edate.isNull(), F.lit("timestamp_out_of_range"))
            .when(pdate != edate, F.lit("date_mismatch"))
            .when(self.any_mismatch(), F.lit("type_mismatch"))
        )

    def detail(self, reason: Column) -> Column:
        """Free text naming what failed: the member and its JSON value, or the names."""

        def shown(name: str) -> Column:
            return F.concat(F.lit(name + "="), F.coalesce(self[name].json_text(), F.lit("")))

        doc_type = F.regexp_extract(F.schema_of_variant(F.col(DOC)), "^[A-Z]+", 0)
        return (
            F.when(reason == "invalid_utf8", F.lit("payload is not well-formed UTF-8"))
            .when(reason == "malformed_json", F.lit("payload is not exactly one JSON value"))
            .when(reason == "not_an_object", F.concat(F.lit("document is "), doc_type))
            .when(reason == "missing_field", F.array_join(self.missing(), ","))
            .when(reason == "timestamp_not_float", shown("event_timestamp"))
            .when(reason == "name_not_string", shown("event_name"))
            .when(reason == "bad_version", shown("event_version"))
            .when(reason == "bad_date", shown("date"))
            .when(reason == "timestamp_out_of_range", shown("event_timestamp"))
            .when(
                reason == "date_mismatch",
                F.concat(shown("date"), F.lit(" event_date="), self.event_date().cast("string"), F.lit(" tz=" + self.tz)),
            )
            .when(reason == "type_mismatch", F.array_join(self.mismatch(), ","))
        )
