"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

Ordinary texts go to the sentencepiece library.  A giant text is split into chunks that
are encoded on their own, although pieces may lie across the cuts:

1. For every piece that can lie across a chunk's start, a pass over the chunk finds the
   pieces that can then lie across its end.  This gives a transfer matrix between the
   states at both cuts, with weight 0 for possible and minus infinity for impossible.
2. The matrices are combined in max-plus algebra, which is associative; the best path
   gives the one true state at every cut.
3. Each chunk is traced back on its own between its two states.

The weights rest on a law of byte-pair merging: a sequence of pieces is the encoding of
its text exactly when every two neighbours are the encoding of theirs.  So the result is
the library's own.  Null texts have no pieces.  A text with the character U+2581, which
stands for a space, comes back from decoding with a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.storage import read_table, stored

GIANT = 1 << 16
CHUNK = 1 << 14
ROWS = 200
Span = tuple[int, int]


class PieceModel:
    """A byte-pair model of the sentencepiece library, also usable on parts of a text."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(self.library.vocab_size()) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {self.library.id_to_piece(i): i for i in ids}
        self.score = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.stay_apart = lru_cache(1 << 16)(self._stay_apart)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text gives the two pieces again."""
        parts = list(left + right)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts == [left, right]
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def across(self, text: str, cut: int) -> list[Span]:
        """The pieces that begin before the cut and end at it or after it."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut) for b in range(cut, min(len(text), a + self.longest) + 1)
                if b == a + 1 or text[a:b] in self.ids]

    def walk(self, text: str, state: Span, end: int, known: dict[int, Span] | None = None) -> dict[int, Span]:
        """The last piece of the encoding up to each position, if ``state`` is the piece before.

        Positions go on until all pieces that begin before ``end`` have been seen.  Once the
        path runs along ``known``, another walk over the same text, the rest is taken from it.
        """
        last = {state[1]: state}
        same = dead = 0
        for at in range(state[1] + 1, min(len(text), end - 1 + self.longest) + 1):
            for begin in range(max(state[1], at - self.longest), min(at, end)):
                before = last.get(begin)
                piece = text[begin:at]
                if before and (at == begin + 1 or piece in self.ids) and (before[0] == before[1] or self.stay_apart(text[before[0] : before[1]], piece)):
                    last[at] = (begin, at)
                    break
            dead = 0 if at in last else dead + 1
            same = same + 1 if known and last.get(at) == known.get(at) else 0
            if dead > self.longest:
                break
            if same > 2 * self.longest:
                last |= {p: span for p, span in known.items() if p > at}
                break
        return last


@lru_cache(2)
def load(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Product of two transfer matrices in max-plus algebra."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def _chunks(batches: Iterator[pd.DataFrame], model_file: str, chunk: int) -> Iterator[pd.DataFrame]:
    """Normalised text of each chunk with as much text around it as a piece can take."""
    model = load(model_file)
    for batch in batches:
        for digest, text in zip(batch["digest"], batch["text"]):
            text = model.library.normalize(text)
            for n, start in enumerate(range(0, len(text), chunk)):
                first = max(0, start - model.longest)
                yield pd.DataFrame({"digest": [digest], "n": [n], "part": [text[first : start + chunk + model.longest]], "start": [start - first], "end": [min(start + chunk, len(text)) - first]})


def _states(model: PieceModel, part: str, start: int) -> list[Span]:
    return model.across(part, start) if start else [(0, 0)]


def transfer(model: PieceModel, part: str, start: int, end: int) -> np.ndarray:
    """Weights between the states at a chunk's start and those at its end."""
    ends = _states(model, part, end)
    known = None
    rows = []
    for state in _states(model, part, start):
        if state[1] >= end:  # the piece covers the whole chunk
            rows.append([0.0 if state == other else -np.inf for other in ends])
            continue
        last = model.walk(part, state, end, known)
        rows.append([0.0 if last.get(b) == (a, b) else -np.inf for a, b in ends])
        if max(rows[-1]) == 0:
            known = known or last
    return np.array(rows)


def _transfers(batches: Iterator[pd.DataFrame], model_file: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [transfer(load(model_file), *x) for x in zip(batch["part"], batch["start"], batch["end"])]
        yield pd.DataFrame({"digest": batch["digest"], "n": batch["n"], "ends": [m.shape[1] for m in found], "weights": [m.astype("float32").tobytes() for m in found]})


def running(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Products of the first matrix with all up to each one, combined in a tree: neighbours first."""
    if len(matrices) < 2:
        return matrices
    pairs = running([combine(a, b) for a, b in zip(matrices[::2], matrices[1::2])])
    between = [combine(before, matrix) for before, matrix in zip(pairs, matrices[2::2])]
    return [matrices[0], *chain.from_iterable(zip(pairs, between)), *pairs[len(between):]]


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the end of each chunk on the best path through all of them.

    The last state of a text is the one that ends with it: pieces there end nowhere else.
    """
    sums = running(matrices)
    at, path = int(sums[-1][0].argmax()), []
    for before, matrix in zip([None, *sums[:-1]][::-1], matrices[::-1]):
        path.append(at)
        if before is not None:
            at = int((before[0] + matrix[:, at]).argmax())
    return path[::-1]


def _scan(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("n")
    path = best_states([np.frombuffer(w, "float32").reshape(-1, ends) for w, ends in zip(group["weights"], group["ends"])])
    return pd.DataFrame({"digest": group["digest"], "n": group["n"], "came": [0, *path[:-1]], "went": path})


def trace(model: PieceModel, part: str, start: int, end: int, came: int, went: int) -> list[int]:
    """Ids of the pieces that begin in the chunk, between the states at its two ends."""
    state, span = _states(model, part, start)[came], _states(model, part, end)[went]
    if span == state:
        return []
    last, pieces = model.walk(part, state, end), []
    while span != state:
        pieces.append(span)
        span = last[span[0]]
    return [i for a, b in reversed(pieces) for i in model.piece_ids(part[a:b])]


def _traces(batches: Iterator[pd.DataFrame], model_file: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [trace(load(model_file), *x) for x in zip(*(batch[c] for c in ("part", "start", "end", "came", "went")))]
        yield pd.DataFrame({"digest": batch["digest"], "n": batch["n"], "ids": found})


def encode_giants(texts: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """``digest, token_ids`` for rows of ``digest, text``; every chunk is a task's row of its own."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = texts.mapInPandas(lambda it: _chunks(it, model_file, chunk), "digest string, n int, part string, start int, end int")
    parts = stored(cut.repartition(tasks, "digest", "n"), "piece-chunks")
    matrices = parts.mapInPandas(lambda it: _transfers(it, model_file), "digest string, n int, ends int, weights binary")
    states = matrices.groupBy("digest").applyInPandas(_scan, "digest string, n int, came int, went int")
    # Chunks are small but take long, so they are dealt to all tasks whatever their bytes: by
    # a hash, as Spark would leave out a shuffle by the keys of the join.
    ids = parts.join(states, ["digest", "n"]).repartition(tasks, F.xxhash64("digest", "n")).mapInPandas(lambda it: _traces(it, model_file), "digest string, n int, ids array<int>")
    return ids.groupBy("digest").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("n", "ids"))), lambda x: x["ids"])).alias("token_ids"))


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str, text_col: str, into: str | None) -> Iterator[pa.RecordBatch]:
    """The rows with their ids and, if asked for, the text that these stand for; few rows at a time."""
    library = load(model_file).library
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            ids = [np.array(library.encode(text or ""), "int32") for text in rows.column(text_col).to_pylist()]
            columns = dict(zip(rows.schema.names, rows.columns))
            columns["token_ids"] = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype("int32"), np.concatenate(ids))
            if into:
                columns[into] = pa.array([library.decode(found.tolist()) for found in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", giant: int = GIANT, chunk: int = CHUNK, decoded: str | None = None) -> DataFrame:
    """Adds ``token_ids`` to every document.  Texts of more than ``giant`` characters are split.

    ``decoded`` names a column for the text that the ids stand for.  Columns of these names are replaced.
    """
    docs = docs.drop("token_ids", *([decoded] if decoded else []))
    text, row = F.col(f"`{text_col}`"), F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    large = F.coalesce(F.char_length(text) > giant, F.lit(False))
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    usual = docs.where(~large).mapInArrow(lambda it: _encoded(it, model_file, text_col, decoded), T.StructType([*docs.schema.fields, *added]))
    giants = docs.where(large).select(row.alias("row"), F.sha2(text, 256).alias("digest"))
    texts = giants.groupBy("digest").agg(F.first(F.col("row")[text_col]).alias("text"))
    found = giants.join(encode_giants(texts, model_file, chunk), "digest").select("row.*", "token_ids")
    return usual.unionByName(decode_documents(found, model_file, decoded) if decoded else found)


def decode_documents(docs: DataFrame, model_file: str, into: str = "decoded") -> DataFrame:
    """Adds the text that ``token_ids`` stand for."""
    @F.pandas_udf(T.StringType())
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([load(model_file).library.decode(np.asarray(x).tolist()) for x in ids], dtype=object)

    return docs.withColumn(into, decode("token_ids"))


def encoded_and_back(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document its ids, their number and whether decoding gives the text again."""
    both = encode_documents(docs.select("doc_id", "text"), model_file, decoded="decoded")
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"), "token_ids")


def document_pieces(spark, folder: str) -> DataFrame:
    """Every row of ``documents`` in pieces of the 32k model in ``TOKENIZER_DIR``."""
    return encoded_and_back(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
