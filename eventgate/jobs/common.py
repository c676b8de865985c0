"""Shared access to a folder of Parquet tables (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..plans.catalogue import Plan, ingested_keys, plan_catalogue, subscription_names
from ..plans.ingest import Ingested, ingest
from ..schema import Schema
from ..session import configure, new_run_folder, path_kind, table_path
from ..sources.messages import (
    read_archive_lines, read_catalogue, read_messages, read_subscriptions, load_catalogue,
)


class Tables:
    """The input tables of one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def messages(self, subscription: str | None = None) -> DataFrame:
        return read_messages(self.spark, self.path("messages"), subscription)

    def message_stream(self, subscription: str | None = None, **options) -> DataFrame:
        """The messages table as a stream, with part files that land in it later.

        A table that is one file is streamed from the folder around it.
        """
        if path_kind(self.spark, self.path("messages")) == "folder":
            return read_messages(self.spark, self.path("messages"), subscription, streaming=True, **options)
        return read_messages(
            self.spark, self.folder, subscription, streaming=True, pathGlobFilter="messages.parquet", **options
        )

    def catalogue(self) -> DataFrame:
        return read_catalogue(self.spark, self.path("catalogue"))

    def subscriptions(self) -> DataFrame:
        return read_subscriptions(self.spark, self.path("subscriptions"))

    def archive_lines(self) -> DataFrame:
        return read_archive_lines(self.spark, self.path("archive_lines"))

    @cached_property
    def schemas(self) -> dict[str, Schema]:
        return load_catalogue(self.catalogue())

    def schema(self, key: str) -> Schema:
        return self.schemas[key].require_valid()

    @cached_property
    def plans(self) -> list[Plan]:
        return plan_catalogue(self.schemas, subscription_names(self.subscriptions()))

    def ingested(self) -> list[Plan]:
        """Catalogue keys that are valid and whose default subscription exists."""
        return ingested_keys(self.plans)

    def subscribed(self) -> dict[str, list[Schema]]:
        """The schemas of all ingested keys by subscription, so that each is parsed once for all of them."""
        out: dict[str, list[Schema]] = {}
        for plan in self.ingested():
            out.setdefault(plan.subscription, []).append(plan.schema)
        return out

    def ingest(self, key: str, *, tz: str = "UTC", **kw) -> Ingested:
        s = self.schema(key)
        return ingest(self.messages(s.default_subscription), s, tz=tz, **kw)

    def run_folder(self, name: str) -> str:
        return new_run_folder(self.spark, name)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
