"""Whole columns of text as flat byte arrays, for vectorised word and substring hashing.

Texts are laid end to end, each followed by one space, so that words never run
from one text into the next. Substrings are compared by a polynomial hash
modulo 2**64 over randomised byte values: with running sums ``C`` of
``value(byte[i]) * BASE**i``, a substring's hash is
``(C[end] - C[start]) * BASE**-start``, which costs the same for any length.
"""

from __future__ import annotations

import ctypes
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
SEND_BYTES = 16 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2)), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """``data``: bytes of all texts, each with a closing space; ``starts``: one offset a text, and the end."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def sums(self, data: np.ndarray | None = None) -> np.ndarray:
        """Running sums from which ``substring_hashes`` reads any substring."""
        data = self.data if data is None else data
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
        return out


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``[start, end)``."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def flatten(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets - offsets[0] + np.arange(n + 1)
    data = np.full(len(raw) + n, 0x20, np.uint8)
    keep = np.ones(len(data), bool)
    keep[starts[1:] - 1] = False
    data[keep] = raw
    return Texts(data, starts)


def cuts(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (offset, rows) of about ``limit`` bytes of text each, or a single longer text."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, to - at
        at = to


def send_to_fragments(parts: Iterator[tuple[int, tuple[bytes, ...]]], names: list[str], limit: int = SEND_BYTES) -> Iterator[pa.RecordBatch]:
    """Packed columns by fragment, joined over many chunks of text.

    ``parts`` yields a fragment and its bytes of every column. A row goes out for
    each fragment with any content whenever ``limit`` bytes have come together, so
    there are never more rows than packed values.
    """
    waiting: dict[int, list[tuple[bytes, ...]]] = defaultdict(list)
    size = 0

    def rows() -> pa.RecordBatch:
        columns = [pa.array([b"".join(c) for c in column], pa.binary()) for column in zip(*(zip(*held) for held in waiting.values()))]
        return pa.record_batch([pa.array(list(waiting), pa.int32()), *columns], names=["fragment", *names])

    for fragment, packed in parts:
        if any(packed):
            waiting[fragment].append(packed)
            size += sum(map(len, packed))
        if size >= limit:
            yield rows()
            waiting.clear()
            size = 0
    if waiting:
        yield rows()


def give_back_memory() -> None:
    """Return freed memory to the system; Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_function(compute: Callable[[Texts], dict[str, np.ndarray]], returns: str):
    """A column function from texts to a struct: ``compute`` gives one array a field for each chunk of texts.

    It counts as non-deterministic, so that Spark never runs it again for a filter on its result.
    """

    @F.arrow_udf(returns)
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [compute(flatten(column.slice(*cut))) for cut in cuts(column)] or [compute(flatten(column))]
            yield pa.StructArray.from_arrays([np.concatenate([p[name] for p in parts]) for name in parts[0]], names=list(parts[0]))
        give_back_memory()

    return run.asNondeterministic()


@dataclass
class Words:
    """Maximal runs of bytes other than space and 0x09-0x0D; ``first``: index of each text's first word, and the end."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words(texts: Texts, lower: bool = False) -> Words:
    """Words of every text with their hashes; ``lower`` folds A-Z first."""
    data = LOWER[texts.data] if lower else texts.data
    white = WHITE[data]
    edges = np.flatnonzero(np.diff(white.view(np.int8), prepend=1, append=1))
    start, end = edges[::2], edges[1::2]
    return Words(start, end, np.searchsorted(start, texts.starts), substring_hashes(texts.sums(data), start, end))


def word_grams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows inside single texts, and the index of each window's first word."""
    n = len(found.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(_BASE) + found.hashes[k : n - size + 1 + k]
    inside = np.ones(n - size + 1, bool)
    for k in range(1, size):
        cut = found.first[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return mix(grams)[inside], np.flatnonzero(inside)
