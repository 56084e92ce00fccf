"""Finding hashes that occur more than once in a corpus cut into pieces.

Every piece sends its distinct hashes, sorted and packed, to the range of
hashes they belong to; there Spark brings together what all pieces hold, and
each piece gets back one bit per hash: does it occur again anywhere? A hash
that a piece holds many times is sent once, with a mark. Sorted hashes travel as
the gaps between them, whose high bytes are mostly zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 16 << 20
_BLOCK = 1 << 19
PACKED = "bucket long, piece long, hashes binary"
ANSWER = "piece long, bucket long, again binary"


def with_pieces(docs: DataFrame, pieces: int) -> DataFrame:
    """``doc_id``, ``text`` and the piece each row belongs to."""
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(pieces)).alias("piece"))


def _ranges(distinct: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The non-empty buckets of sorted 63-bit hashes and where each begins (one more at the end)."""
    edges = np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)
    edges = (edges + np.uint64(buckets - 1)) // np.uint64(buckets) << np.uint64(31)
    first = np.searchsorted(distinct, edges)
    bucket = np.flatnonzero(np.diff(first))
    return bucket, np.append(first[bucket], len(distinct))


def _to_gaps(ranked: np.ndarray) -> None:
    """Turn sorted numbers, where they lie, into the gaps between them: all lowest bytes first, then the next ones, which compresses well."""
    gaps = np.diff(ranked, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    ranked.view(np.uint8).reshape(8, -1)[:] = gaps.T


def _from_gaps(packed: list[pa.Buffer]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several such lists in one array, and where each list begins (one more at the end)."""
    at = np.cumsum([0, *(len(p) // 8 for p in packed)])
    every = np.empty(at[-1], np.uint64)
    for p, a, b in zip(packed, at[:-1], at[1:], strict=True):
        every[a:b].view(np.uint8).reshape(-1, 8)[:] = np.frombuffer(p, np.uint8).reshape(8, -1).T
        np.cumsum(every[a:b], out=every[a:b])
    return every, at


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 63-bit hashes in order, and which of them were given more than once."""
    ranked = hashes >> np.uint64(1)
    ranked.sort()
    first = np.ones(len(ranked) + 1, bool)
    first[1:-1] = ranked[1:] != ranked[:-1]
    n = 0
    for lo in range(0, len(ranked), _BLOCK):  # moved together where they lie, which saves a copy
        part = ranked[lo:lo + _BLOCK][first[lo:min(lo + _BLOCK, len(ranked))]]
        ranked[n:n + len(part)] = part
        n += len(part)
    return ranked[:n], ~first[1:][first[:-1]]


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes are, without their last bit, in the sorted array ``known``."""
    found = np.zeros(len(hashes), bool)
    for lo in range(0, len(hashes) if len(known) else 0, _BLOCK):
        part = hashes[lo:lo + _BLOCK] >> np.uint64(1)
        order = np.argsort(part)  # searching in order is several times faster
        part = part[order]
        found[lo + order] = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
    return found


def pack(hashes: np.ndarray, piece: int, buckets: int) -> pa.RecordBatch:
    """The rows of schema PACKED that one piece sends."""
    marked, repeated = _distinct(hashes)
    bucket, at = _ranges(marked, buckets)
    marked <<= np.uint64(1)
    marked |= repeated
    for a, b in zip(at[:-1], at[1:], strict=True):
        _to_gaps(marked[a:b])
    # The column is the array itself, not a copy: a piece can hold as many hashes as bytes.
    packed = pa.Array.from_buffers(pa.binary(), len(bucket), [None, pa.array(at * 8, pa.int32()).buffers()[1], pa.py_buffer(marked)])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int64()), pa.array(np.full(len(bucket), piece), pa.int64()), packed], ["bucket", "piece", "hashes"])


def find_repeats(packed: DataFrame) -> DataFrame:
    """For each packed row with a repeated hash, a bit per hash that tells which (schema ANSWER)."""
    def compare(table: pa.Table) -> pa.Table:
        every, at = _from_gaps([x.as_buffer() for x in table.column("hashes")])
        distinct, shared = _distinct(every)
        again = _among(every, distinct[shared]) | (every & np.uint64(1)).astype(bool)
        bits = [again[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        keep = [b.any() for b in bits]
        return pa.table({
            "piece": table.column("piece").filter(pa.array(keep)), "bucket": table.column("bucket").filter(pa.array(keep)),
            "again": pa.array([np.packbits(b).tobytes() for b in bits if b.any()], pa.binary())})

    return packed.groupBy("bucket").applyInArrow(compare, ANSWER)


def unpack(hashes: np.ndarray, answer: pa.Table, buckets: int) -> np.ndarray:
    """Which of a piece's hashes, in their own order, occur more than once in the corpus."""
    distinct, _ = _distinct(hashes)
    again = np.zeros(len(distinct), bool)
    bucket, at = _ranges(distinct, buckets)
    for b, bits in zip(answer.column("bucket").to_pylist(), answer.column("again"), strict=True):
        i = int(np.searchsorted(bucket, b))
        again[at[i]:at[i + 1]] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=at[i + 1] - at[i])
    return _among(hashes, distinct[again])
