"""Quality of documents, learned from labels.

A word's vector is the sum of random index vectors of the words next to it, over all
documents (random indexing).  Words are letters or runs of signs; they share ``BUCKETS``
rows by hash, so the table has a fixed size however many words there are.  A document is
the mean of its words' vectors, rare words counting more.  A network with one hidden
layer turns it into a probability, and a temperature fitted on rows that the network has
not seen keeps that probability honest.

At most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id, are used for
fitting; word vectors come from every document.  Null and empty texts are scored as a
document without words.  Labels that are null are ignored, and repeated ones averaged.
Without both kinds of label every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.storage import read_table
from eventgate.llm.word_hashes import LETTERS_AND_SIGNS, word_hashes

BUCKETS = 1 << 13
WIDTH = 32
TRAINING_ROWS = 20_000
HIDDEN = 32
THRESHOLD = 0.3


def _index_vectors() -> np.ndarray:
    """For each bucket four places in a vector, the first two counted up and the others down."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(WIDTH), (BUCKETS, 1)), axis=1)[:, :4]


def _buckets(texts: pd.Series) -> Iterator[np.ndarray]:
    for hashes in word_hashes(texts.tolist(), LETTERS_AND_SIGNS):
        yield (hashes % np.uint64(BUCKETS)).astype("int64")


def _context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Context vectors and counts of the words of one task: a row for each bucket."""
    places = _index_vectors()
    sums, counts = np.zeros(BUCKETS * WIDTH), np.zeros(BUCKETS)

    def add(group: list[np.ndarray]) -> None:
        words = np.concatenate(group)
        counts[:] += np.bincount(words[words >= 0], minlength=BUCKETS)
        for a, b in ((words[:-1], words[1:]), (words[1:], words[:-1])):
            beside = (a >= 0) & (b >= 0)
            rows, at = a[beside] * WIDTH, places[b[beside]]
            for i, sign in enumerate((1, 1, -1, -1)):
                sums[:] += sign * np.bincount(rows + at[:, i], minlength=BUCKETS * WIDTH)

    border, group, size = np.array([-1]), [], 0
    for batch in batches:
        for words in _buckets(batch["text"]):
            group += [words, border]
            size += len(words)
            if size > 1 << 20:
                add(group)
                group, size = [], 0
    if group:
        add(group)
    seen = np.flatnonzero(counts)
    table = pd.DataFrame(sums.reshape(BUCKETS, WIDTH)[seen], columns=[f"v{i}" for i in range(WIDTH)])
    yield table.assign(bucket=seen, n=counts[seen])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of all word buckets (``BUCKETS`` x ``WIDTH``), scaled by how rare the words are."""
    names = [*(f"v{i}" for i in range(WIDTH)), "n"]
    schema = ", ".join(f"{n} double" for n in names[:-1]) + ", bucket long, n double"
    sums = docs.select(F.col(text_col).alias("text")).mapInPandas(_context_sums, schema).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names))
    table = np.zeros((BUCKETS, WIDTH + 1))
    found = sums.toPandas()  # one row for each bucket at most
    table[found["bucket"]] = found[names]
    vectors, counts = table[:, :-1], table[:, -1]
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    rare = np.log1p(counts.sum() / np.maximum(counts, 1))[:, None]
    return (vectors / np.maximum(lengths, 1e-9) * rare).astype("float32")


def document_vectors(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zero for a text without words."""
    out = np.zeros((len(texts), WIDTH))
    for i, words in enumerate(_buckets(texts)):
        if len(words):
            counts = np.bincount(words, minlength=BUCKETS) if len(words) > BUCKETS else None
            out[i] = (counts @ vectors if counts is not None else vectors[words].sum(axis=0)) / len(words)
    return out


@dataclass
class Network:
    """A hidden layer of rectified units and a calibrated sigmoid."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60) -> Network:
    """Adam on four fifths of the rows; the temperature with the least log loss on the rest."""
    rng = np.random.default_rng(3)
    net = Network(x.mean(axis=0) if len(x) else np.zeros(WIDTH), x.std(axis=0) + 1e-6 if len(x) else np.ones(WIDTH),
                  [rng.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    if len(set(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        net.layers[2][:], net.layers[3][:] = 0, np.log(share / (1 - share))
        return net
    held = np.arange(len(y)) % 5 == 0
    z, t = (x[~held] - net.centre) / net.spread, y[~held]
    first, second, step = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(t)), max(1, len(t) // 256)):
            w1, b1, w2, b2 = net.layers
            hidden = np.maximum(z[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - t[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            step += 1
            for i, gradient in enumerate((z[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * gradient
                second[i] = 0.999 * second[i] + 0.001 * gradient**2
                net.layers[i] = net.layers[i] - 0.005 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    logits, truth = net.logits(x[held]), y[held]
    loss = lambda heat: np.logaddexp(0, np.where(truth > 0.5, -logits, logits) / heat).mean()
    net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by checksum, that is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Network]:
    """Word vectors of all documents, and a network fitted on labels outside the held-out fifth."""
    vectors = word_vectors(docs, text_col)
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
        .groupBy("id").agg(F.round(F.avg("label")).alias("label")).orderBy(F.xxhash64("id"), "id").limit(training_rows)
    )
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "vector": list(document_vectors(batch["text"], shared.value))})

    schema = T.StructType([T.StructField("id", labels.schema[id_col].dataType), T.StructField("label", T.DoubleType()), T.StructField("vector", T.ArrayType(T.DoubleType()))])
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
        .mapInPandas(pooled, schema).dropDuplicates(["id"]).toPandas().sort_values("id")
    )
    x = np.array(rows["vector"].tolist()).reshape(len(rows), WIDTH)
    return vectors, fit_network(x, rows["label"].to_numpy("float64"))


def with_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", score_col: str = "quality_score") -> DataFrame:
    """Adds the probability that a document is good."""
    vectors, network = train(docs, labels, id_col, text_col, label_col)
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        vectors, network = shared.value
        return pd.Series(network.scores(document_vectors(texts, vectors)))

    return docs.withColumn(score_col, score(text_col))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``."""
    scored = with_quality(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
