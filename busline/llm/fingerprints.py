"""Document fingerprints of prefix polynomial hashes.

A text's prefix array holds the polynomial hash of every prefix, modulo a prime. Two lookups in it
give the hash of any span, so equal spans are found without reading them, and the longest common
extension of two texts by binary search over its length.

A fingerprint keeps, besides the length and the hash of the whole text, the hashes of prefixes and of
suffixes at distances of one power of two, 17 to 32 of each for long texts, and the hashes of all
spans that the text falls into when it is cut where the hash of the last eight code points says so. An
edit changes only the spans around it; equal passages fall into equal spans wherever they stand.

From two fingerprints alone a binary search gives how much the texts share at the start and at the end,
and their equal spans how much they share anywhere. Their likeness is the greater of both as a share of
the longer text. Equal texts have equal fingerprints and a likeness of 1. Spans have some 32 code points
at any length of text, so a fingerprint takes about a third of its text's size.

Null and empty texts have one fingerprint, of length 0. Texts are hashed by code points.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 747_796_405)
CHECKPOINTS = 32
# Code points that decide on a cut, how many places there are to a cut, and the longest span.
CUT_BY, CUT_EVERY, LONGEST_SPAN = 8, 32, 256
_LANE = 1 << 10


@cache
def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ..., count - 1 modulo the prime; count is a power of two."""
    row = np.ones(1, np.uint64)
    while len(row) < count:
        row = np.concatenate([row, row * np.uint64(pow(base, len(row), PRIME)) % np.uint64(PRIME)])
    return row


class Prefixes:
    """The prefix array of a text: `sums[i]` is the sum of code point j times base ** j over j < i."""

    def __init__(self, text: str, base: int) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        room = 1 << max(12, len(points).bit_length())
        self.inverse = _powers(pow(base, -1, PRIME), room)
        terms = points * _powers(base, room)[: len(points)] % np.uint64(PRIME)
        # Lanes of 1,024 terms: their running sums stay below 2^41, and so do those of the lanes' own.
        lanes = np.concatenate([terms, np.zeros(-len(terms) % _LANE, np.uint64)]).reshape(-1, _LANE).cumsum(1)
        before = np.concatenate([np.zeros(1, np.uint64), lanes[:-1, -1] % np.uint64(PRIME)]).cumsum() if len(lanes) else np.zeros(0, np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), ((lanes + before[:, None]) % np.uint64(PRIME)).ravel()])[: len(points) + 1]

    def span(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Hashes of spans, moved to power 0 so that they are equal wherever a span stands."""
        return (self.sums[end] + np.uint64(PRIME) - self.sums[start]) % np.uint64(PRIME) * self.inverse[start] % np.uint64(PRIME)


def common_extension(one: Prefixes, other: Prefixes, at: int, other_at: int) -> int:
    """How many code points two texts share from the given places on."""
    low, high = 0, min(len(one.sums) - 1 - at, len(other.sums) - 1 - other_at)
    while low < high:
        middle = (low + high + 1) // 2
        if one.span(at, at + middle) == other.span(other_at, other_at + middle):
            low = middle
        else:
            high = middle - 1
    return low


def _step(length: int) -> int:
    """The smallest power of two that leaves at most `CHECKPOINTS` places in a text."""
    return 1 << max(0, (max(0, length - 1) // CHECKPOINTS).bit_length())


def _spans(prefixes: Prefixes) -> str:
    """Hash and length less 1 of each span between cuts that the content sets, as 8 and 2 hexadecimal digits."""
    length = len(prefixes.sums) - 1
    ends = np.arange(CUT_BY, length)
    cuts = ends[prefixes.span(ends - CUT_BY, ends) % np.uint64(CUT_EVERY) == 0]
    edges = np.concatenate([[0], cuts, [length]])
    # Where no cut comes for long, as in a repeated character, spans of the greatest length follow each other.
    pieces = -(-np.diff(edges) // LONGEST_SPAN)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(edges[:-1], pieces) + (np.arange(len(first)) - first) * LONGEST_SPAN
    stops = np.append(starts[1:], length)[: len(starts)]
    packed = np.empty((len(starts), 5), np.uint8)
    packed[:, :4] = prefixes.span(starts, stops).astype(">u4").view(np.uint8).reshape(-1, 4)
    packed[:, 4] = stops - starts - 1
    return packed.tobytes().hex()


def _shared_spans(one: str, other: str) -> int:
    """How many code points lie in spans that both texts have, each as often as both have it."""
    (spans, times), (others, other_times) = (
        np.unique(np.frombuffer(bytes.fromhex(s), np.uint8).reshape(-1, 5).astype(np.int64) @ (1 << np.arange(32, -1, -8)), return_counts=True) for s in (one, other)
    )
    both, at, other_at = np.intersect1d(spans, others, assume_unique=True, return_indices=True)
    return int(((both & 255) + 1) @ np.minimum(times[at], other_times[other_at]))


def fingerprint_of(text: str) -> str:
    """`length:hash:prefix hashes:suffix hashes:spans`, in hexadecimal but for the length; see `_spans`."""
    first, second = (Prefixes(text, base) for base in BASES)
    length = len(text)
    at = np.arange(_step(length), length + 1, _step(length))
    prefixes = "".join(f"{h:08x}" for h in first.sums[at].tolist())
    suffixes = "".join(f"{h:08x}" for h in first.span(length - at, np.full(len(at), length)).tolist())
    return f"{length}:{int(first.sums[-1]):08x}{int(second.sums[-1]):08x}:{prefixes}:{suffixes}:{_spans(first)}"


def _shared(one: str, other: str, steps: tuple[int, int]) -> int:
    """The longest common prefix (or suffix) at places that both fingerprints keep."""
    step = max(steps)
    places = [i * step for i in range(1, min(len(one) // 8 * steps[0], len(other) // 8 * steps[1]) // step + 1)]
    at = lambda hashes, own, place: hashes[(place // own - 1) * 8 : place // own * 8]
    low, high = 0, len(places)
    while low < high:
        middle = (low + high + 1) // 2
        place = places[middle - 1]
        if at(one, steps[0], place) == at(other, steps[1], place):
            low = middle
        else:
            high = middle - 1
    return low * step


def likeness_of(one: str, other: str) -> float:
    if one == other:
        return 1.0
    (n, _, *hashes, spans), (m, _, *others, other_spans) = one.split(":"), other.split(":")
    n, m = int(n), int(m)
    steps = _step(n), _step(m)
    shared = sum(_shared(a, b, steps) for a, b in zip(hashes, others))
    return min(max(shared, _shared_spans(spans, other_spans)), n, m) / max(n, m)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; see `fingerprint_of`."""

    @F.pandas_udf("string")
    def marked(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(fingerprint_of)

    return marked(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of the longer text, from 0 to 1, that two fingerprints' texts have in common."""

    @F.pandas_udf("double")
    def compared(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(a, b) for a, b in zip(first, second)], dtype="float64")

    return compared(one, other)
