"""Hash every word of a batch of texts with array arithmetic, without a Python loop over words."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = b" \t\n\v\f\r"
#: Bytes of text that are hashed at once; it bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Results of a task after which its worker gives unused memory back.
BATCHES = 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEEP = np.arange(256, dtype=np.uint8)
_LOWER = _KEEP.copy()
_LOWER[65:91] += 32
_IS_SPACE = np.isin(_KEEP, np.frombuffer(SPACES, np.uint8))


@dataclass
class Words:
    """The words of several texts, one after the other.

    ``hashes``: 64 bits per word; ``starts`` and ``ends``: byte range of each word in ``data``;
    ``bounds``: text ``i`` holds words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def lean(run: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """``run(*tables)``, after which the worker gives unused memory back.

    Spark keeps workers for later tasks, and what they hold on to is missing there.
    """
    result = run(*tables)
    give_back()
    return result


def lean_batches(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, with unused memory given back after every :data:`BATCHES` results and at the end."""
    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(run(given), 1):
            yield batch
            del batch
            if n % BATCHES == 0:
                give_back()
        give_back()
    return batches


def give_back() -> None:
    """Return the memory that Arrow and the C library hold on to, though nothing uses it, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text (or items of a list column) each, or of one row."""
    sizes = np.diff(offsets(texts))
    first, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > first and total + size > limit:
            yield first, row
            first, total = row, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def offsets(texts: pa.Array) -> np.ndarray:
    """Where each row of a string or list column begins in the column's data, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]


def plain_texts(column: pa.Array) -> pa.Array:
    """The column as strings with 32-bit offsets, null read as the empty text."""
    return column.cast(pa.string()).fill_null("")


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts (from :func:`plain_texts`) at ASCII white space and hash each word.

    ``lower`` reads A-Z as a-z.  Equal words have equal hashes wherever they stand.
    """
    at = offsets(texts).astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None else np.empty(0, np.uint8)
    at = at - at[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word ends where its text ends
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = hash_spans(_LOWER[data] if lower else data, starts, ends)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, at))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte range ``starts`` to ``ends`` of ``data``; ranges may not be empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; the caller drops runs that cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    np.multiply(sums[size:] - sums[:-size], powers(_INVERSE, len(hashes))[:n], out=out)
    return mix(out)
