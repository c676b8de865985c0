"""Hashes of all words of many texts, computed on whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes that are hashed together; words that go on in the next slice are carried over.
SLICE = 1 << 19
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.array([chr(b).isalnum() or b in (39, 95) or b >= 128 for b in range(256)])
#: Every byte belongs to a class, 0 for white space; a word ends where the class changes.
WHOLE_WORDS = np.where(_SPACE, 0, 1).astype("uint8")
LETTERS_AND_SIGNS = np.where(_SPACE, 0, np.where(_LETTER, 1, 2)).astype("uint8")
_FACTOR = 0x9E3779B97F4A7C15


def _values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype="uint64")
    values[_SPACE] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _values(lower) for lower in (False, True)}


def _powers(factor: int) -> np.ndarray:
    factors = np.full(SLICE, factor, dtype="uint64")
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSE = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def _sum_slice(data: bytes, classes: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Weighted sums of the words of up to ``SLICE`` bytes, and where they begin."""
    raw = np.frombuffer(data, "uint8")
    kind = classes[raw]
    starts = np.flatnonzero((kind > 0) & (kind != np.concatenate([[0], kind[:-1]])))
    if not len(starts):
        return np.empty(0, "uint64"), starts
    terms = _VALUES[lower][raw]
    terms *= _POWERS[: len(raw)]
    return np.add.reduceat(terms, starts) * _INVERSE[starts], starts


def _hash_long(data: bytes, classes: np.ndarray, lower: bool) -> np.ndarray:
    """Hashes of the words of a text of any length."""
    found = [np.empty(0, "uint64")]
    begun = 0  # where the last word begins
    for at in range(0, len(data), SLICE):
        sums, starts = _sum_slice(data[at : at + SLICE], classes, lower)
        if at and classes[data[at]] and classes[data[at]] == classes[data[at - 1]]:
            found[-1][-1:] += sums[:1] * np.uint64(pow(_FACTOR, at - begun, 2**64))
            sums, starts = sums[1:], starts[1:]
        if len(starts):
            found.append(sums)
            begun = at + int(starts[-1])
    return mix(np.concatenate(found))


def word_hashes(texts: Sequence[str | None], classes: np.ndarray = WHOLE_WORDS, lower: bool = False) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order.  ``lower`` ignores the case of A-Z."""
    group: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if group:
            sums, starts = _sum_slice(b"\n".join(group), classes, lower)
            ends = np.cumsum([len(x) + 1 for x in group])[:-1]
            yield from np.split(mix(sums), np.searchsorted(starts, ends))
            group.clear()

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) + 1 > SLICE:
            yield from flush()
            size = 0
        if len(data) >= SLICE:
            yield _hash_long(data, classes, lower)
        else:
            group.append(data)
            size += len(data) + 1
    yield from flush()
