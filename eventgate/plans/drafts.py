"""Draft schemas for payloads that no schema describes yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import Member, is_object_text, numbers_as_strings
from ..functions.types import candidate
from ..operators.parse import DOC, TEXT, fence, with_document
from ..schema import ENVELOPE_TYPES

# The types a member may get, the first one winning where several fit as many values.
CHOICES = ("BOOLEAN", "INTEGER", "FLOAT", "DATE", "TIMESTAMP", "STRING")


def draft_fields(messages: DataFrame) -> DataFrame:
    """Per subscription and top-level member: the ``type`` that fits most of its values.

    Every value votes for each type that it fits.  ``n_present`` counts the messages with the
    member, ``n_misfit`` the non-null values that the type doesn't fit.  Envelope fields have
    fixed types.  The type is null where no value fits any, as with objects and arrays.
    """
    objects = with_document(messages).where(F.col(DOC).isNotNull() & is_object_text(F.col(TEXT)))
    written = F.try_variant_get(F.try_parse_json(numbers_as_strings(F.col(TEXT))), "$", "map<string,variant>")
    maps = fence(objects, values=F.try_variant_get(F.col(DOC), "$", "map<string,variant>"), written=written)
    members = maps.select("subscription", "written", F.explode("values").alias("member", "value"))
    members = fence(members, kind=F.schema_of_variant("value"), literal=F.try_variant_get(F.element_at("written", F.col("member")), "$", "string"))
    number = Member("", F.col("value"), F.col("kind"), F.lit(None), literal=F.col("literal"))
    members = fence(members, decimal=number.as_decimal())
    value = Member("", F.col("value"), F.col("kind"), F.lit(None), F.col("decimal"), F.col("literal"))
    fits = {name: candidate(value, name).isNotNull() for name in CHOICES}
    # A version of ``true`` counts as 1, as it does on ingestion.
    fits["INTEGER"] = fits["INTEGER"] | ((F.col("member") == "event_version") & F.coalesce(value.is_boolean & value.as_boolean(), F.lit(False)))
    votes = fence(members, **{f"fits_{name}": F.coalesce(fit, F.lit(False)) for name, fit in fits.items()})
    counted = votes.groupBy("subscription", "member").agg(
        F.count(F.lit(1)).alias("n_present"), F.count(F.when(F.col("kind") != "VOID", True)).alias("n_values"),
        *[F.count(F.when(F.col(f"fits_{name}"), True)).alias(name) for name in CHOICES])
    most = F.greatest(*CHOICES)
    best = F.coalesce(*[F.when((F.col(name) == most) & (most > 0), F.lit(name)) for name in CHOICES])
    for name, declared in ENVELOPE_TYPES.items():
        best = F.when(F.col("member") == name, F.lit(declared)).otherwise(best)
    counted = fence(counted, type=best)
    fitting = F.coalesce(*[F.when(F.col("type") == name, F.col(name)) for name in CHOICES], F.lit(0))
    return counted.select("subscription", "member", "type", "n_present", (F.col("n_values") - fitting).alias("n_misfit"))
