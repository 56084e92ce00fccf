"""Array helpers for text columns inside Arrow tasks.

Texts are read as UTF-8 bytes straight from Arrow buffers, a block of
documents at a time, so memory follows the block (or the longest single
text), not the partition. Words are maximal runs of bytes other than space
and \\t \\n \\v \\f \\r. Hashes are 64-bit Rabin-Karp sums modulo 2**64 with
random byte codes, passed through a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.session import work_dir

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_tables = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    if len(_tables[inverse]) < n:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _tables[inverse] = np.cumprod(steps)
    return _tables[inverse][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range; equal content, equal hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, inverse=True)[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into blocks of whole rows: first row, last row + 1, bytes, offsets from 0."""
    data, at = utf8(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield lo, hi, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi


def word_ranges(data: np.ndarray, offsets: np.ndarray,
                is_space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and the first word of each row (one more at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = is_space[data]
    before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
    before[1:], after[:n] = space, space
    before[offsets] = after[offsets] = True
    starts = np.flatnonzero(~space & before[:n])
    ends = np.flatnonzero(~space & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for every word."""
    return range_hashes(_CODES[data], starts, ends)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive codes."""
    first = np.arange(max(0, len(codes) - size + 1))
    return range_hashes(codes, first, first + size)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``size`` that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n), -1)
    return np.cumsum(edges[:n]) > 0


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so later steps start from files."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces_of(docs: DataFrame, piece_bytes: int) -> int:
    """How many pieces of about ``piece_bytes`` the texts of ``docs`` make."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    return 1 + (total or 0) // piece_bytes


def chosen_bytes(data: np.ndarray, chosen: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The chosen bytes of every row, joined, as a binary column."""
    at = np.concatenate([[0], np.cumsum(chosen)])[offsets].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(data[chosen])]).cast(pa.binary())


def runs(flags: np.ndarray, first: np.ndarray) -> pa.Array:
    """The maximal runs of set flags in each row, as a list of {start, end} counted from the row's first flag."""
    edge = np.concatenate([[False], flags, [False]])
    start = edge[1:] & ~edge[:-1]
    end = ~edge[1:] & edge[:-1]
    inner = first[(first > 0) & (first < len(flags))]
    cut = inner[flags[inner] & flags[inner - 1]]  # a run never crosses rows
    start[cut] = end[cut] = True
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    at = np.searchsorted(starts, first)
    base = np.repeat(first[:-1], np.diff(at))
    spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans)
