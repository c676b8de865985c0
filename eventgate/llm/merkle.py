"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Every row is a leaf.  The leaves of a group (such as a language) ascend by id, and every
``fanout`` consecutive nodes become their parent until one is left, the group's subroot.
The subroots become the dataset's root in the same way.  A row with its proof is enough
to check that it belongs to the dataset unchanged.

Parents come from a slot pivot: conditional aggregates spread the children of each parent
into ``fanout`` columns.  All columns together give the parent's digest; without a node's
own slot they are its siblings.  ``HEIGHT`` levels are folded after one shuffle, in blocks
of bounded size, so a group may hold any share of the rows.

Null values are leaves' parts of their own; null groups come first, as do null ids.  Rows
that share an id are ordered by their digests, so equal rows are interchangeable.  An
empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.storage import stored

FANOUT = 2
HEIGHT = 9


def leaf_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values, each as its size in bytes, a colon and itself, or ``-`` if null."""
    def part(value: Column) -> Column:
        written = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on the path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Adds ``at``, the position by ``rank`` within ``grp``, and ``nodes``, the group's size.

    Rows are sorted over all tasks; what comes before each task's rows is summed up in a
    table with one row per task and group.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.repartitionByRange(tasks, "grp", "rank").sortWithinPartitions("grp", "rank").drop("rank")
    rows = stored(ordered.withColumn("nth", F.monotonically_increasing_id()), "merkle-leaves")
    rows = rows.withColumn("task", F.shiftright("nth", 33))
    group = Window.partitionBy("grp")
    before = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("grp", "task").agg(F.min("nth").alias("first"), F.count("*").alias("size")).select(
        "grp", "task", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(group).alias("nodes"))
    return rows.join(stored(parts, "merkle-parts"), ["grp", "task"]).withColumn("at", F.col("nth") + F.col("shift")).drop("task", "nth", "shift")


def _lifted(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Replaces each node by its ancestor ``height`` levels up, in ``top``, and adds the ``path`` to it."""
    rows = nodes.selectExpr("*", f"at div {fanout**height} AS block", "node AS top0").repartition("grp", "block")
    levels = []
    for n in range(height):
        # Every level is worked out from the first positions, so that expressions stay short.
        slot, more, run = f"at div {fanout**n} % {fanout}", f"nodes > {fanout**n}", f"OVER (PARTITION BY grp, block, at div {fanout ** (n + 1)})"
        children = [f"slot{n}_{i}" for i in range(fanout)]
        rows = rows.selectExpr("*", *[f"max(CASE WHEN {slot} = {i} THEN top{n} END) {run} AS {c}" for i, c in enumerate(children)])
        rows = rows.selectExpr("*", f"CASE WHEN {more} THEN sha2(concat_ws('', {', '.join(children)}), 256) ELSE top{n} END AS top{n + 1}")
        before, after = (", ".join(f"CASE WHEN {slot} {sign} {i} THEN {c} END" for i, c in enumerate(children)) for sign in "><")
        levels.append(f"CASE WHEN {more} THEN struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after) END")
    kept = [c for c in nodes.columns if c not in ("at", "nodes")]
    return rows.selectExpr(*kept, "block", f"top{height} AS top", f"array_compact(array({', '.join(levels)})) AS path", f"ceil(nodes / {fanout**height}) AS nodes")


def _climbed(nodes: DataFrame, most: int, fanout: int, height: int) -> DataFrame:
    """Adds the group's ``top`` and the ``path`` up to it, where no group has more than ``most`` nodes."""
    rows = _lifted(nodes, fanout, height)
    if most <= fanout**height:
        return rows.drop("nodes", "block")
    blocks = rows.groupBy("grp", "block").agg(F.first("top").alias("node"), F.first("nodes").alias("nodes"))
    above = _climbed(stored(blocks.withColumn("at", F.col("block")).withColumnRenamed("block", "id"), "merkle-blocks"), -(-most // fanout**height), fanout, height)
    above = above.select("grp", F.col("id").alias("block"), F.col("top").alias("higher"), F.col("path").alias("rest"))
    return rows.join(above, ["grp", "block"]).withColumn("path", F.concat("path", "rest")).withColumn("top", F.col("higher")).drop("nodes", "block", "higher", "rest")


def _rooted(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    placed = _placed(nodes)
    most = placed.agg(F.max("nodes")).first()[0] or 0
    return _climbed(placed, most, fanout, height)


def manifest(docs: DataFrame, columns: list[str], group_col: str = "lang", id_col: str = "doc_id", keep: dict[str, Column] | None = None,
             fanout: int = FANOUT, height: int = HEIGHT) -> DataFrame:
    """Per row ``leaf, subroot, root`` and ``path``, after the columns in ``keep`` (default: the id).

    ``columns`` are what a leaf stands for, in this order.  ``path`` lists, from the leaf up,
    the siblings before and after each node; `folded_root` and `proof_digest` read it.
    """
    keep = keep or {id_col: F.col(f"`{id_col}`")}
    leaf = leaf_digest(*(F.col(f"`{c}`") for c in columns))
    # Structs are equal and ordered where their values are null, too.
    leaves = docs.select(F.struct(F.col(f"`{group_col}`").alias("name")).alias("grp"), F.col(f"`{id_col}`").alias("id"), leaf.alias("node"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("row"))
    rows = _rooted(leaves.withColumn("rank", F.struct("id", "node")).drop("id"), fanout, height)
    subroots = stored(rows.groupBy("grp").agg(F.first("top").alias("node")), "merkle-subroots")
    whole = _rooted(subroots.select(F.struct(F.lit(0).alias("name")).alias("grp"), F.col("grp").alias("rank"), F.col("grp").alias("of"), "node"), fanout, height)
    whole = whole.select(F.col("of").alias("grp"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return rows.join(whole, "grp").select("row.*", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))
