"""Alignment of two tokenizers: which of their tokens end together, and how often.

Every text is encoded by a byte-level vocabulary (A) and by pieces (B).  Where tokens of
both end at the same byte, a group ends, and the last A token and the last B token of the
group are linked.  For every document the result says how its links fare in the whole
corpus: how often each pair of ids is linked, and whether it is the most frequent one of
its B id.

The pairs are counted outside of memory, by sorted runs:

1. Each task gathers the links of many documents into a run.  Its distinct pairs are
   sorted by B id, dealt out by radix of the B id and compressed.
2. For each radix the runs meet in a merge with a heap, which sums up each pair.  Pairs of
   one B id follow each other, so its highest count is known as soon as they end.  The
   counts then go back to each run in the order of its pairs.
3. Each run reads its documents' links against the counts that came back.

A run holds a pair once however frequent it is, and no merge takes many more than
``FAN_IN`` runs: more are merged in groups first.  So no id and no source gathers in one task.

Null and empty texts have no tokens and no links; nor do texts that either tokenizer
changes, as their bytes can't be compared.  Repeated rows and ids count each time.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.storage import read_table, stored
from eventgate.llm.token_files import Encoder

RUN = 1 << 20
FAN_IN = 256
_PARTS = "array<struct<radix: int, pairs: binary>>"


def pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype("<i8").tobytes() for c in columns), 1)


def unpack(packed: bytes, columns: int = 1) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i8").reshape(columns, -1)


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece

        self.first = Encoder(byte_file, np.dtype("int32"))
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size = self.second.vocab_size()
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = [self.first.tokens.get(i, b"") for i in range(max(self.first.tokens) + 1)]
        self.lengths = [np.array(list(map(len, tokens))) for tokens in (self.tokens, self.pieces)]
        #: Every id as text with what follows it: another id of its side, the other side, or the next group.
        self.written = {sign: np.array([f"{i}{sign}" for i in range(max(len(self.tokens), size))], object) for sign in ",|;"}

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of A and of B, and where the linked tokens are among them; None without tokens."""
        whole = (" " + text).encode()
        a, b = self.first.ids(" " + text), np.array(self.second.encode(text), "int32")
        if not text or b"".join(map(self.tokens.__getitem__, a.tolist())) != whole or b"".join(map(self.pieces.__getitem__, b.tolist())) != whole:
            return None
        ends, others = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        at = np.searchsorted(others, ends)
        together = others[at] == ends
        return a, b, np.flatnonzero(together), at[together]

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text: ids of A, a bar, ids of B, and semicolons between groups."""
        out = np.empty(len(a) + len(b), object)
        before = np.concatenate([[0], last_b + 1])
        place_a = np.arange(len(a)) + before[np.searchsorted(last_a, np.arange(len(a)))]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
        out[place_a], out[place_b] = self.written[","][a], self.written[","][b]
        out[place_a[last_a]], out[place_b[last_b]] = self.written["|"][a[last_a]], self.written[";"][b[last_b]]
        return "".join(out.tolist())[:-1]


def _runs(batches: Iterator[pd.DataFrame], byte_file: str, piece_file: str, radixes: int, size: int) -> Iterator[pd.DataFrame]:
    """One row per run: its documents, their links as positions among the run's pairs, and the pairs by radix."""
    from pyspark import TaskContext

    aligner, task, number = Aligner(byte_file, piece_file), TaskContext.get().partitionId(), 0
    docs, links, held = [], [], 0

    def run() -> pd.DataFrame:
        pairs, place, counts = np.unique(np.concatenate([np.empty(0, "int64"), *links]), return_inverse=True, return_counts=True)
        radix = (pairs >> 32) % radixes
        order = np.argsort(radix, kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        found, starts = np.unique(radix[order], return_index=True)
        parts = [{"radix": int(r), "pairs": pack(pairs[chosen], counts[chosen])} for r, chosen in zip(found, np.split(order, starts[1:]))]
        return pd.DataFrame({"run": [task << 32 | number], "docs": [docs], "links": [pack(moved[place])], "parts": [parts]})

    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            found = aligner.align(text or "")
            if found:
                a, b, last_a, last_b = found
                links.append(b[last_b].astype("int64") << 32 | a[last_a])
                held += len(last_a)
                written = hashlib.sha256(aligner.groups(*found).encode()).hexdigest()
            docs.append({"id": doc, "n_a": len(found[0]) if found else 0, "n_b": len(found[1]) if found else 0, "n_groups": len(found[2]) if found else 0, "groups_sha256": written if found else ""})
            if held >= size:
                yield run()
                docs, links, held, number = [], [], 0, number + 1
    if docs:
        yield run()


def _entries(packed: pd.Series) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Every pair in order, with its entries ``pair, run, count``."""
    runs = [unpack(p, 2).tolist() for p in packed]
    return groupby(merge(*[zip(pairs, repeat(n), counts) for n, (pairs, counts) in enumerate(runs)]), itemgetter(0))


def count_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """For every run of one radix, in the order of its pairs: twice their counts over all runs, plus 1 for the highest of a B id."""
    out = [array("q") for _ in range(len(group))]
    for _, same in groupby(_entries(group["pairs"]), lambda entry: entry[0] >> 32):
        waiting = []
        for _, entries in same:
            entries = list(entries)
            waiting.append((sum(e[2] for e in entries), [e[1] for e in entries]))
        best = max(waiting)[0]
        for count, runs in waiting:
            for n in runs:
                out[n].append(2 * count + (count == best))
    return pd.DataFrame({"run": group["run"], "radix": group["radix"], "counts": [pack(np.array(c)) for c in out]})


def _fused(group: pd.DataFrame) -> pd.DataFrame:
    """One run from several."""
    sums = np.array([(pair, sum(e[2] for e in entries)) for pair, entries in _entries(group["pairs"])]).reshape(-1, 2).T
    return pd.DataFrame({"run": group["into"].iloc[:1], "radix": group["radix"].iloc[:1], "pairs": [pack(*sums)]})


def _handed_down(runs: pd.DataFrame, fused: pd.DataFrame) -> pd.DataFrame:
    """The counts of a fused run for each of the runs in it."""
    pairs, counts = unpack(fused["pairs"].iloc[0], 2)[0], unpack(fused["counts"].iloc[0])[0]
    own = [counts[np.searchsorted(pairs, unpack(p, 2)[0])] for p in runs["pairs"]]
    return pd.DataFrame({"run": runs["run"], "radix": runs["radix"], "counts": [pack(c) for c in own]})


def _counted(parts: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """``run, radix, counts`` for rows of ``run, radix, pairs``."""
    schema = "run long, radix int, counts binary"
    if runs <= fan_in:
        return parts.groupBy("radix").applyInPandas(count_pairs, schema)
    fewer = -(-runs // fan_in)
    parts = parts.withColumn("into", F.pmod(F.xxhash64("run"), F.lit(fewer)))
    fused = stored(parts.groupBy("radix", "into").applyInPandas(_fused, "run long, radix int, pairs binary"), "fused-runs")
    counted = fused.join(_counted(fused, fewer, fan_in), ["run", "radix"]).withColumnRenamed("run", "into")
    return parts.groupBy("radix", "into").cogroup(counted.groupBy("radix", "into")).applyInPandas(_handed_down, schema)


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up what came back for each document's links."""
    for batch in batches:
        for docs, links, parts in zip(batch["docs"], batch["links"], batch["counts"]):
            rows = pd.DataFrame(list(docs))
            ordered = sorted(parts if parts is not None else [], key=lambda p: p["radix"])
            found = np.concatenate([np.empty(0, "int64"), *(unpack(p["counts"])[0] for p in ordered)])[unpack(links)[0]]
            ends = np.cumsum(rows["n_groups"].to_numpy())
            for name, values in (("n_best", found & 1), ("count_sum", found >> 1)):
                sums = np.concatenate([[0], np.cumsum(values)])
                rows[name] = sums[ends] - sums[ends - rows["n_groups"]]
            yield rows.assign(n_links=rows["n_groups"])


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, fan_in: int = FAN_IN) -> DataFrame:
    """Per document ``doc_id``, its tokens, groups and links, and how its links fare in all documents."""
    radixes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    doc = f"id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, groups_sha256: string"
    runs = stored(texts.mapInPandas(lambda it: _runs(it, byte_file, piece_file, radixes, run), f"run long, docs array<struct<{doc}>>, links binary, parts {_PARTS}"), "aligned-runs")
    counted = _counted(runs.select("run", F.inline("parts")), runs.count(), fan_in)
    back = counted.groupBy("run").agg(F.collect_list(F.struct("radix", "counts")).alias("counts"))
    out = T._parse_datatype_string(f"{doc}, n_links: bigint, n_best: bigint, count_sum: bigint")
    rows = runs.select("run", "docs", "links").join(back, "run", "left").mapInPandas(_summed, out)
    return rows.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark, folder: str) -> DataFrame:
    """The 50k byte-level vocabulary against the 32k pieces, both from ``TOKENIZER_DIR``, over all ``documents``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, folder, "documents"), *files)
