"""Words of whole texts as 64-bit hashes, computed for an Arrow batch of texts at a time.

A word is a run of bytes other than the space and the control characters tab to carriage return.
Hashes are polynomial in the word's bytes, modulo 2^64, and then mixed; equal words always have
equal hashes. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_SEGMENT = 1 << 16


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse, from exponent 0."""
    rows = []
    for number in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, number, np.uint64)
        steps[0] = 1
        rows.append(np.multiply.accumulate(steps))
    return rows[0], rows[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(size, _SEGMENT).bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers that spreads every bit over the whole number."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind one another, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
    data = plain.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = bounds[0] if len(bounds) else 0
    return raw[first : bounds[-1] if len(bounds) else 0], bounds - first


class Words:
    """The words of a batch of texts: `hashes`, byte positions `starts` and `ends`, and `bounds`.

    Words bounds[i] up to bounds[i + 1] are those of text i. `spaces` tells of each byte value whether it
    lies between words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, spaces: np.ndarray = _SPACE) -> None:
        self.raw, text_bounds = text_bytes(texts)
        solid = ~spaces[self.raw]
        edge = np.zeros(len(solid) + 1, bool)
        edge[text_bounds] = True
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1] | edge[1:-1]
        last[:-1] &= ~solid[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.hashes = self._hashed(LOWER[self.raw] if lower else self.raw, solid)

    def _hashed(self, raw: np.ndarray, solid: np.ndarray) -> np.ndarray:
        """Word hashes, a segment of about 64 KB at a time to bound the memory."""
        out, word = np.empty(len(self.starts), np.uint64), 0
        while word < len(self.starts):
            begin = self.starts[word]
            until = max(word + 1, int(np.searchsorted(self.ends, begin + _SEGMENT, "right")))
            end = self.ends[until - 1]
            up, down = powers(_BYTE_BASE, int(end - begin))
            terms = (raw[begin:end].astype(np.uint64) + np.uint64(1)) * solid[begin:end] * up[: end - begin]
            at = self.starts[word:until] - begin
            out[word:until] = mixed(np.add.reduceat(terms, at) * down[at])
            word = until
        return out

    def windows(self, size: int, base: int = _WORD_BASE) -> np.ndarray:
        """A hash for the `size` words from each word on; past a text's last whole window, unused."""
        count, out, step = len(self.hashes), np.zeros(len(self.hashes), np.uint64), _SEGMENT
        up, down = powers(base, step + size)
        for begin in range(0, max(0, count - size + 1), step):
            part = self.hashes[begin : begin + step + size - 1]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * up[: len(part)], out=total[1:])
            here = len(part) - size + 1
            out[begin : begin + here] = mixed((total[size : size + here] - total[:here]) * down[:here])
        return out

    def whole(self, size: int) -> np.ndarray:
        """Whether a whole window of `size` words of one text starts at each word."""
        whole = np.ones(len(self.hashes), bool)
        filled = np.diff(self.bounds) > 0
        begins, ends = self.bounds[:-1][filled], self.bounds[1:][filled]
        for left in range(1, size):
            whole[np.maximum(begins, ends - left)] = False
        return whole


def in_parts(batch: pa.RecordBatch, texts: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of text at most, or of one text, to bound the memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, begin = np.cumsum(lengths), 0
    while begin < batch.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def to_planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first; what their high bytes have in common then compresses."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    rows = np.frombuffer(planes, np.uint8).reshape(size, len(planes) // size)
    return np.ascontiguousarray(rows.T).view(kind).ravel()
