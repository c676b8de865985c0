"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

Patterns find e-mail and IP addresses, card numbers and phone numbers in their usual
forms.  A linear-chain conditional random field then looks for forms that they miss, such
as ``name (at) host (dot) org``.  It labels tokens by their shapes and those of their
neighbours, is trained on a small labelled table, and is decoded with the Viterbi
algorithm.  What it finds is kept only if it reads as such data once it is spelled plainly,
and doesn't overlap a pattern's span.

All of a text is read, however long.  The field looks at the surroundings of digits, of
``@``, of dots within words and of the word "dot", as no such data lies elsewhere.  Null
and empty texts have no spans.  Spans of different kinds may overlap; they are sorted by
start, then kind.  Every row is judged on its own, so repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Possessive repeats and the look-behinds keep the time linear on texts without any match.
PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: An address may begin right behind another one, inside what looks like one word.
NEXT_EMAIL = re.compile(PATTERNS["email"].pattern.partition(")")[2])
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """The tests that a pattern's match must pass."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    if kind == "email":
        return True
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    pattern, end = PATTERNS[kind], 0
    while found := (kind == "email" and end and NEXT_EMAIL.match(text, end)) or pattern.search(text, end):
        yield found
        end = found.end()


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of every kind that pass its tests."""
    return [(kind, m.start(), m.end()) for kind in KINDS if NEEDED[kind] in text for m in _matches(kind, text) if is_valid(kind, m.group())]


# -- the field ------------------------------------------------------------------------

#: Label 0 is outside of any data; each kind has one for its first token and one for the others.
LABELS = 1 + 2 * len(KINDS)
REACH = 2
NEVER = -1e9
SEED = re.compile(r"[0-9@]+|\.[A-Za-z]|\b[Dd][Oo][Tt]\b")
AROUND = 40
BREAK = "\0" * REACH
WORDS = 1 << 10
SHAPES = 2 * (128 + 8 + 8 + WORDS)
CHAIN = 1 << 18  # characters that are decoded at once


def passages(text: str) -> Iterator[tuple[int, str]]:
    """Where personal data can be: start and text of each stretch around digits and the like."""
    begin = end = -1
    for seed in SEED.finditer(text):
        if begin >= 0 and seed.start() - end > 2 * AROUND:
            yield max(0, begin - AROUND), text[max(0, begin - AROUND) : end + AROUND]
            begin = -1
        begin, end = seed.start() if begin < 0 else begin, seed.end()
    if begin >= 0:
        yield max(0, begin - AROUND), text[max(0, begin - AROUND) : end + AROUND]


def shapes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and shapes of the tokens: runs of letters, runs of digits, and single signs.

    A run of digits is known by its length, a sign by itself and a short word by a hash.  A
    shape also tells whether white space comes before the token.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("int64")
    small = codes | 32
    kind = np.select([np.isin(codes, [9, 10, 11, 12, 13, 32, 160]), (codes >= 48) & (codes < 58), (small >= 97) & (small < 123) | (codes > 127)], [0, 1, 2], 3)
    before = np.concatenate([[0], kind[:-1]])
    starts = np.flatnonzero((kind > 0) & ((kind != before) | (kind == 3)))
    if not len(starts):
        return starts, starts, starts
    edges = np.flatnonzero(np.concatenate([kind[1:] != kind[:-1], [True]]) | (kind == 3)) + 1
    ends = edges[np.searchsorted(edges, starts, "right")]
    size, which = ends - starts, kind[starts]
    sums = np.concatenate([[0], np.cumsum(small)])
    hashed = (31 * (sums[ends] - sums[starts]) + 7 * small[starts] + size) % WORDS
    word = np.where(size <= 5, 144 + hashed, 136 + np.minimum(size, 13) - 6)
    shape = np.select([which == 1, which == 2], [128 + np.minimum(size, 8) - 1, word], codes[starts] % 128)
    return starts, ends, 2 * shape + (before[starts] == 0)


@dataclass
class Field:
    """Weights of the shapes at each distance from a token, and of one label after another."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, shape: np.ndarray) -> np.ndarray:
        """Score of every label at every token; breaks are outside of all data."""
        near = np.pad(shape, [(0, 0)] * (shape.ndim - 1) + [(REACH, REACH)])
        out = sum(self.weights[d][near[..., d : d + shape.shape[-1]]] for d in range(2 * REACH + 1))
        out[shape < 2, 1:] = NEVER
        return out

    def labels(self, shape: np.ndarray) -> np.ndarray:
        """The best labels of one chain of tokens, by the Viterbi algorithm.

        The chain is cut into blocks that are worked through side by side from every label
        that may come before them; then the blocks are joined.
        """
        width = int(len(shape) ** 0.5) + 1
        score = self.scores(np.pad(shape, (0, -len(shape) % width))).reshape(-1, width, LABELS)
        rows = np.arange(len(score))
        best = np.where(np.eye(LABELS, dtype=bool), 0.0, NEVER)[None].repeat(len(score), 0)
        back = np.empty((width, len(score), LABELS, LABELS), "int8")
        for t in range(width):
            ways = best[..., None] + self.steps
            back[t], best = ways.argmax(2), ways.max(2) + score[:, t, None]
        total, came = np.where(np.arange(LABELS) == 0, 0.0, NEVER), []
        for block in best:
            ways = total[:, None] + block
            came.append(ways.argmax(0))
            total = ways.max(0)
        entry, last = np.empty((2, len(score)), int)
        at = int(total.argmax())
        for row in rows[::-1]:
            last[row], at = at, came[row][at]
            entry[row] = at
        found = np.empty((len(score), width), int)
        for t in reversed(range(width)):
            found[:, t] = last
            last = back[t][rows, entry, last]
        return found.reshape(-1)[: len(shape)]


def _allowed() -> np.ndarray:
    """Transitions without those into the middle of data that hasn't begun."""
    steps = np.zeros((LABELS, LABELS))
    for inside in range(2, LABELS, 2):
        steps[:, inside] = NEVER
        steps[[inside - 1, inside], inside] = 0
    return steps


def _examples(texts: list[str], spans: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """Shapes and labels of the labelled texts, one per row, filled up with breaks."""
    rows = []
    for text, known in zip(texts, spans):
        starts, ends, shape = shapes(BREAK + text + BREAK)
        label = np.zeros(len(shape), int)
        for kind, begin, end in known:
            inside = np.flatnonzero((starts >= begin + REACH) & (ends <= end + REACH))
            label[inside], label[inside[:1]] = 2 * KINDS.index(kind) + 2, 2 * KINDS.index(kind) + 1
        rows.append((shape, label))
    size = max(len(s) for s, _ in rows)
    return tuple(np.array([np.pad(row[i], (0, size - len(row[i]))) for row in rows]) for i in (0, 1))


def train(texts: list[str], spans: list[list[Span]], rounds: int = 80, rate: float = 0.15, decay: float = 1e-3) -> Field:
    """Fit the field to labelled texts by maximum likelihood."""
    field = Field(np.zeros((2 * REACH + 1, SHAPES, LABELS)), _allowed())
    if not texts:
        return field
    shape, label = _examples(texts, spans)
    near = np.pad(shape, ((0, 0), (REACH, REACH)))
    known, seen = np.eye(LABELS)[label], np.zeros((LABELS, LABELS))
    np.add.at(seen, (label[:, :-1], label[:, 1:]), 1)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (field.weights, field.steps)]
    length = shape.shape[1]
    for n in range(1, rounds + 1):
        step, score = np.exp(field.steps), field.scores(shape)
        score = np.exp(score - score.max(2, keepdims=True))
        ahead, behind = np.empty_like(score), np.ones_like(score)
        ahead[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = ahead[:, t - 1] @ step * score[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        pairs = np.zeros((LABELS, LABELS))
        for t in range(length - 1, 0, -1):
            rest = score[:, t] * behind[:, t]
            chance = 1 / np.einsum("ri,ij,rj->r", ahead[:, t - 1], step, rest)
            pairs += step * ((ahead[:, t - 1] * chance[:, None]).T @ rest)
            behind[:, t - 1] = rest @ step.T
            behind[:, t - 1] /= behind[:, t - 1].sum(1, keepdims=True)
        found = ahead * behind
        missed = known - found / found.sum(2, keepdims=True)
        slopes = [np.stack([np.stack([np.bincount(near[:, d : d + length].ravel(), missed[..., k].ravel(), SHAPES) for k in range(LABELS)], 1) for d in range(2 * REACH + 1)]), seen - pairs]
        for weights, slope, (mean, square) in zip((field.weights, field.steps), slopes, moments):
            slope = np.where(weights > NEVER / 2, slope / len(texts) - decay * weights, 0)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += rate * mean / (1 - 0.9**n) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    field.weights = field.weights.astype("float32")
    return field


def plainly(kind: str, text: str) -> str:
    """The text as the patterns know it: without spaces, and with signs for their names."""
    if kind in ("email", "ip"):
        for word, sign in (("at", "@"), ("dot", ".")):
            text = re.sub(rf"\s*[\[({{<]\s*(?:{word}|{re.escape(sign)})\s*[\])}}>]\s*|\s+{word}\s+", sign, text, flags=re.I)
        return re.sub(r"\s", "", text)
    return ("+" if kind == "phone" else "") + _digits(text)


def _reads_as(kind: str, text: str) -> bool:
    plain = plainly(kind, text)
    return bool(PATTERNS[kind].fullmatch(plain)) and is_valid(kind, plain)


def _decoded(texts: list[str], field: Field) -> Iterator[tuple[int, Span]]:
    """Spans that the field finds, with the number of their text."""
    chain, origin, size = [], [], 0

    def flush() -> Iterator[tuple[int, Span]]:
        joined = BREAK + BREAK.join(chain) + BREAK
        begins = np.cumsum([REACH, *(len(part) + REACH for part in chain)])
        starts, ends, shape = shapes(joined)
        label = field.labels(shape)
        first = np.flatnonzero(label % 2 == 1)
        for i in first:
            last = i
            while last + 1 < len(label) and label[last + 1] == label[i] + 1:
                last += 1
            part = int(np.searchsorted(begins, starts[i], "right")) - 1
            kind, (text, offset) = KINDS[(label[i] - 1) // 2], origin[part]
            begin, end = int(starts[i] - begins[part]), int(ends[last] - begins[part])
            if _reads_as(kind, chain[part][begin:end]):
                yield text, (kind, offset + begin, offset + end)

    for n, text in enumerate(texts):
        for offset, part in passages(text):
            chain.append(part)
            origin.append((n, offset))
            size += len(part)
            if size > CHAIN:
                yield from flush()
                chain, origin, size = [], [], 0
    if chain:
        yield from flush()


def find_spans(texts: list[str], field: Field) -> list[list[tuple[str, int, int, bool]]]:
    """Per text the kind, start and end of each span, and whether a pattern found it."""
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    for n, (kind, start, end) in _decoded(texts, field):
        if not any(by_pattern and start < b and a < end for _, a, b, by_pattern in found[n]):
            found[n].append((kind, start, end, False))
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])) for spans in found]


def mark_personal_data(docs: DataFrame, labelled: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """Adds the spans of personal data: an array of ``kind, start, end, by_pattern``.

    Positions are code points, ends exclusive.  ``labelled`` has texts with known ``spans``
    (``kind, start, end``) and is read whole to train the field, so keep it to a few thousand
    short texts; without any rows only the patterns count.
    """
    rows = labelled.select("text", "spans").collect()
    field = docs.sparkSession.sparkContext.broadcast(train([r["text"] for r in rows], [[tuple(s) for s in r["spans"]] for r in rows]))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = find_spans([text or "" for text in texts], field.value)
        return pd.Series([[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in each] for each in found], dtype=object)

    return docs.withColumn(into, spans(F.col(f"`{text_col}`")))


def written_spans(spans) -> F.Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_personal_data(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of spans of each kind that patterns find, their digest, and all spans."""
    marked = mark_personal_data(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")), labelled)
    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}')) AS LONG) AS n_{kind}") for kind in KINDS]
    return marked.select("doc_id", *counts, F.sha2(written_spans(base), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans"))
