"""URL filter: host and path rules, then a list of blocked URLs.

Rules decide first.  For the others, every listed URL sets four bits in one block of a
Bloom filter.  The filter has a fixed number of blocks, so it can always be broadcast.
A URL whose bits are all set may be listed; only those URLs are joined with the list
itself, which removes the false hits.

Listed and checked URLs are compared in canonical form: host without ``www.``, path
without closing slashes, query without ``utm_`` parameters, no scheme and no fragment.
A null URL, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.bloom import join_few
from eventgate.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), r"(^|&)utm_[^&]*", ""), "^&", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest ``(verdict, host/path)`` rule that fits, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    ``blocked`` has one column of URLs, in any spelling.  Columns of those four names are replaced.
    """
    listed = stored(blocked.select(canonical_url(F.col(blocked.columns[0])).alias("canonical")).where("canonical <> ''").distinct(), "listed-urls")
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(f"`{url_col}`")
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("canonical"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("verdict", verdict)
    undecided = join_few(rows.where("verdict IS NULL"), listed.withColumn("found", F.lit(True)), "canonical")
    undecided = undecided.withColumn("verdict", F.when(F.col("found"), "block").otherwise("allow"))
    names = ["host", "path", "rule", "verdict"]
    return undecided.select("row.*", *names).unionByName(rows.where("verdict IS NOT NULL").select("row.*", *names))
