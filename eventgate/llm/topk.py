"""Exact top-k inner products by reading sorted lists, without random access.

Vectors are turned into integers and packed into blocks.  In a block every component has
its values in sorted order, and a query reads each list from the end that helps it most,
by the sign of its own component.  After each round a vector has a lower bound (what has
been read, plus the worst value of each unread list) and an upper bound (plus the value
at which that list stands).  A query stops when no vector outside its best ``k`` can
reach them; their final scores are then resolved.

Queries and vectors meet block by block, so nothing is broadcast and no task holds more
than two blocks.  Vectors that are null, or have null or non-finite components, take no
part.  A missing component counts as 0.  A vector is never its own neighbour, nor is a row that repeats
its id; a query whose id repeats is asked once, with the smallest of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate.llm.storage import read_table, stored

BLOCK = 4096
SCALE = 1024
#: Parts of the data that are searched apart from each other.
PARTS = 64
#: Parts of each list that are read before the bounds are compared again.
ROUNDS = (0.1, 0.4, 1.0)


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _pack(batches: Iterator[pd.DataFrame], scale: int) -> Iterator[pd.DataFrame]:
    """Rows of ids and vectors to blocks of packed integers."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at : at + BLOCK]
            width = max(map(len, part["vector"]))
            values = np.zeros((len(part), width))
            for row, vector in zip(values, part["vector"]):
                row[: len(vector)] = vector
            yield pd.DataFrame({"ids": [part["id"].to_numpy("int64").tobytes()], "width": [width], "vectors": [np.floor(scale * values).astype("int64").tobytes()]})


def _blocks(rows: DataFrame, scale: int, name: str) -> DataFrame:
    packed = rows.mapInPandas(lambda it: _pack(it, scale), "ids binary, width int, vectors binary")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), name)


def _unpack(ids: bytes, width: int, vectors: bytes, to: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "int64")
    values = np.frombuffer(vectors, "int64").reshape(len(ids), width).astype("float64")
    return ids, np.pad(values, ((0, 0), (0, to - width)))


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """``(query id, vector id, score)`` of the ``k`` best of one block for each query.

    Sums of integers below 2**53 are exact in doubles, so the bounds are exact too.
    """
    n = len(ids)
    order = np.sort(vectors, axis=0)
    rank = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0, kind="stable")
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    waiting = np.arange(len(queries))
    for part in ROUNDS:
        depth = n if part == 1.0 else int(n * part)
        if depth == 0 or len(waiting) == 0:
            continue
        top, bottom = rank >= n - depth, rank < depth
        q_up, q_down = up[waiting].T, down[waiting].T
        read = (vectors * top) @ q_up + (vectors * bottom) @ q_down
        if depth == n:
            low = high = read
        else:
            worst = order[0][:, None] * q_up, order[-1][:, None] * q_down
            stand = order[n - depth][:, None] * q_up, order[depth - 1][:, None] * q_down
            low = read + ~top @ worst[0] + ~bottom @ worst[1]
            high = read + ~top @ stand[0] + ~bottom @ stand[1]
        left = []
        for column, q in enumerate(waiting):
            own = ids == query_ids[q]
            lows, highs = np.where(own, -np.inf, low[:, column]), np.where(own, -np.inf, high[:, column])
            if depth < n:
                if n <= k:
                    left.append(q)
                    continue
                bar = np.partition(lows, n - k)[n - k]
                inside = np.flatnonzero(highs >= bar)
                if len(inside) > k:
                    left.append(q)
                    continue
                scores = vectors[inside] @ queries[q]
            else:
                bar = np.partition(lows, n - k)[n - k] if n > k else -np.inf
                inside = np.flatnonzero((lows >= bar) & ~own)
                scores = lows[inside]
            best = np.lexsort((ids[inside], -scores))[:k]
            yield from ((int(query_ids[q]), int(ids[inside[i]]), int(scores[i])) for i in best)
        waiting = np.array(left, dtype=int)


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` of each query over all blocks that follow each other with the same query block."""
    asked, best = None, None
    for batch in batches:
        for pair in batch.itertuples():
            width = max(pair.width, pair.q_width)
            queries, vectors = _unpack(pair.q_ids, pair.q_width, pair.q_vectors, width), _unpack(pair.ids, pair.width, pair.vectors, width)
            found = pd.DataFrame(block_top_k(*queries, *vectors, k), columns=["query_id", "vec_id", "score"])
            if pair.q_block == asked:
                found = pd.concat([best, found]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
            elif best is not None:
                yield best
            asked, best = pair.q_block, found
    if best is not None:
        yield best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Components are scaled and rounded down to integers first.  Ties go to the smaller id.
    """
    def rows(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & _usable(F.col("vector")))

    data = _blocks(rows(vectors), scale, "vector-blocks")
    asked = _blocks(rows(queries).groupBy("id").agg(F.min("vector").alias("vector")).coalesce(1 + queries.count() // BLOCK), scale, "query-blocks")
    # Query blocks are copied to every part of the data, whose own blocks are moved once.  A
    # merge join reads both from sorted files, so no side has to fit in memory as a whole.
    parts = min(PARTS, max(1, data.count()))
    left = asked.select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("vectors").alias("q_vectors"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = data.select("ids", "width", "vectors", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"))
    found = left.join(right.hint("merge"), "part").mapInPandas(lambda it: _search(it, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
