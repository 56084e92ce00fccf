"""Removing long passages that repeat within or across documents.

Every window of 35 consecutive words gets a Rabin-Karp hash, and Spark counts
the hashes over the whole corpus. Words covered by a window that occurs more
than once are removed; overlapping windows merge into maximal intervals.

All windows take part: each piece of the corpus sends eight bytes per distinct
window. Windows that repeat by this hash are compared once more by a second one,
so that a window is taken for another only if both hashes agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.repeat_counts import PACKED, PIECE_BYTES, find_repeats, pack, unpack, with_pieces
from dockline.llm.text_blocks import (
    chosen_bytes,
    covered,
    mix,
    pieces_of,
    runs,
    text_blocks,
    window_hashes,
    word_codes,
    word_ranges,
)
from dockline.sources.tables import read_table

WINDOW_WORDS = 35

_SECOND = np.uint64(0xA0761D6478BD642F)  # turns word codes into those of the second hash


def _windows(data: np.ndarray, offsets: np.ndarray, size: int):
    """Word ranges, first word of each row, start of each window within a row, and two hashes of each."""
    starts, ends, first = word_ranges(data, offsets)
    codes = word_codes(data, starts, ends)
    last = np.repeat(first[1:], np.diff(first))[:max(0, len(codes) - size + 1)]
    at = np.flatnonzero(np.arange(len(last)) + size <= last)
    return starts, ends, first, at, window_hashes(codes, size)[at], window_hashes(mix(codes ^ _SECOND), size)[at]


def _all_hashes(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    found = [_windows(data, offsets, size)[4:] for _, _, data, offsets in text_blocks(texts.combine_chunks())]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *(x for x, _ in found)]), np.concatenate([none, *(x for _, x in found)])


def _repeated(hashes: np.ndarray, seconds: np.ndarray, answer: pa.Table, pieces: int) -> np.ndarray:
    """Which windows occur again by both hashes. Answers on the second have negative buckets."""
    bucket = answer.column("bucket").to_numpy()
    again = unpack(hashes, answer.filter(pa.array(bucket >= 0)), pieces)
    confirmed = answer.filter(pa.array(bucket < 0))
    confirmed = confirmed.set_column(confirmed.column_names.index("bucket"), "bucket", pa.array(-1 - bucket[bucket < 0], pa.int64()))
    again[again] = unpack(seconds[again], confirmed, pieces)
    return again


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that occurs again.

    Words are runs of characters other than space and \\t \\n \\v \\f \\r, compared
    unchanged; windows are judged on the input. Returns ``doc_id, n_words,
    n_removed, removed`` (intervals of word numbers, end exclusive) and
    ``kept_text``, the kept words joined by one space. A null or empty text
    gives no words and an empty ``kept_text``. Each row is a document of its
    own, also where ids repeat or are null. Other columns are ignored.
    """
    pieces = pieces_of(docs, piece_bytes)
    cut = with_pieces(docs, pieces)

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([pack(_all_hashes(table.column("text"), size)[0], key[0].as_py(), pieces)])

    def send_second(docs: pa.Table, answer: pa.Table) -> pa.Table:
        hashes, seconds = _all_hashes(docs.column("text"), size)
        piece = docs.column("piece")[0].as_py() if docs.num_rows else 0
        return pa.Table.from_batches([pack(seconds[unpack(hashes, answer, pieces)], piece, pieces)])

    def remove(docs: pa.Table, answer: pa.Table) -> pa.Table:
        texts = docs.column("text").combine_chunks()
        again = _repeated(*_all_hashes(docs.column("text"), size), answer, pieces)
        done, out = 0, []
        for lo, hi, data, offsets in text_blocks(texts):
            starts, ends, first, at, _, _ = _windows(data, offsets, size)
            gone = covered(at[again[done:done + len(at)]], size, len(starts))
            done += len(at)
            kept = np.flatnonzero(~gone)
            row = np.searchsorted(first, kept, "right")
            joined = kept[:-1][row[1:] == row[:-1]]  # a kept word follows in the same row
            edges = np.zeros(len(data) + 1, np.int8)
            edges[starts[kept]] += 1
            edges[ends[kept]] -= 1
            chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
            data = data.copy()
            data[ends[joined]], chosen[ends[joined]] = 32, True
            removed = np.concatenate([[0], np.cumsum(gone)])[first]
            out.append(pa.record_batch({
                "doc_id": docs.column("doc_id").combine_chunks()[lo:hi].cast(pa.int64()),
                "n_words": pa.array(np.diff(first), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64()),
                "removed": runs(gone, first), "kept_text": chosen_bytes(data, chosen, offsets).cast(pa.string())}))
        return pa.Table.from_batches(out, schema=_SCHEMA)

    answers = find_repeats(cut.groupBy("piece").applyInArrow(send, PACKED))
    seconds = find_repeats(cut.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(send_second, PACKED))
    answers = answers.unionByName(seconds.withColumn("bucket", -1 - F.col("bucket")))
    return cut.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string")


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])


def document_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the ``documents`` table: counts, the hash of what stays, intervals."""
    out = remove_repeated_windows(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
