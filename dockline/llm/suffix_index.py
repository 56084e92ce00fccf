"""Removing long byte strings that repeat, with a logarithmic family of suffix indexes.

A suffix array over every byte would be many times the corpus, so the arrays
are sparse: of the 50-byte strings in each 200-byte window the one with the
least hash is picked, and only suffixes that begin at a picked place are
indexed. Equal windows pick the same place, so no match is lost. Suffixes are
ordered by the hash of their first 50 bytes.

Documents arrive in batches. A new batch's suffixes are sorted and merge-scanned
against every level of the index; then levels of equal size merge, so that there
are never more levels than the logarithm of the number of batches. Suffixes met
again point out the windows that may repeat, and these are compared over their
whole 200 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.repeat_counts import ANSWER, PACKED, PIECE_BYTES, find_repeats, pack, unpack, with_pieces
from dockline.llm.text_blocks import (
    chosen_bytes,
    covered,
    pieces_of,
    range_hashes,
    runs,
    staged,
    text_blocks,
    window_hashes,
)
from dockline.sources.tables import read_table

MATCH_BYTES = 200
PREFIX_BYTES = 50
BATCHES = 4
BLOCK_BYTES = 1 << 18  # every byte of a block takes some ten numbers of 8 bytes

_BYTE_CODES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_SUFFIXES = -1  # in place of a bucket: the row holds a piece's repeated suffixes


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least (or greatest) of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    return best(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _windows(data: np.ndarray, offsets: np.ndarray, size: int):
    """Places of all windows within a text and the least prefix hash in each; places and prefix hashes of the picked suffixes."""
    if len(data) < size:
        nowhere, none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return nowhere, none, nowhere, none
    prefixes = window_hashes(_BYTE_CODES[data], PREFIX_BYTES)
    width = size - PREFIX_BYTES + 1
    least = _sliding(prefixes, width, np.minimum)
    end = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + size <= end
    # A place is picked if some window within the text has its hash as the least.
    around = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    around[width - 1:width - 1 + len(least)] = np.where(inside, least, 0)
    picked = np.flatnonzero(prefixes == _sliding(around, width, np.maximum))
    at = np.flatnonzero(inside)
    return at, least[at], picked, prefixes[picked]


class SuffixIndex:
    """Levels of sorted suffix tables; level n holds 2**n batches."""

    def __init__(self):
        self.levels: dict[int, DataFrame] = {}
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch (``key``, ``n``) and note which of its suffixes occur again in it or in a level."""
        new = staged(suffixes.groupBy("key").agg(F.sum("n").alias("n")).sortWithinPartitions("key"), "suffixes")
        self.matches.append(new.where("n > 1").select("key"))
        for level in self.levels.values():
            self.matches.append(new.select("key").hint("merge").join(level.select("key"), "key"))
        order = 0
        while order in self.levels:
            new = self.levels.pop(order).unionByName(new).groupBy("key").agg(F.sum("n").alias("n"))
            new = staged(new.sortWithinPartitions("key"), "suffixes")
            order += 1
        self.levels[order] = new

    def repeated(self) -> DataFrame:
        """The suffixes that occur more than once in all batches so far."""
        out = self.matches[0]
        for more in self.matches[1:]:
            out = out.unionByName(more)
        return out.distinct()


def remove_repeated_strings(docs: DataFrame, size: int = MATCH_BYTES, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that starts anywhere else too.

    Texts are UTF-8 bytes; matches never cross texts, may overlap, and are
    judged on the input. Returns ``doc_id, n_bytes, n_removed, removed``
    (maximal intervals of bytes, end exclusive) and ``kept`` (the remaining
    bytes; a cut may fall inside a character). A null or empty text has no
    bytes. Each row is a document of its own, also where ids repeat or are
    null. Other columns are ignored.
    """
    if size < PREFIX_BYTES:
        raise ValueError(f"matches shorter than {PREFIX_BYTES} bytes are not indexed")
    pieces = pieces_of(docs, piece_bytes)
    cut = with_pieces(docs, pieces)

    def index(batches):
        for batch in batches:
            piece_of = batch.column("piece").to_numpy()
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for lo, _, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                _, _, places, keys = _windows(data, offsets, size)
                found.append((piece_of[lo + np.searchsorted(offsets, places, "right") - 1], keys))
            piece, keys = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((keys, piece))
            piece, keys = piece[order], keys[order]
            first = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (keys[1:] != keys[:-1])])[:len(keys)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece[first], pa.int64()), pa.array(keys[first].view(np.int64)),
                 pa.array(np.diff(first, append=len(keys)), pa.int64())], ["piece", "key", "n"])

    suffixes = staged(cut.select("piece", "text").mapInArrow(index, "piece long, key long, n long"), "piece-suffixes")
    family = SuffixIndex()
    for batch in range(BATCHES):
        family.add(suffixes.where(F.col("piece") % BATCHES == batch))

    def together(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = np.unique(table.column("key").to_numpy().view(np.uint64))
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int64()), "bucket": pa.array([_SUFFIXES], pa.int64()),
                         "again": pa.array([keys.tobytes()], pa.binary())})

    known = staged(suffixes.join(family.repeated(), "key", "left_semi").select("piece", "key")
                   .groupBy("piece").applyInArrow(together, ANSWER), "repeated-suffixes")

    def possible(texts: pa.ChunkedArray, known: pa.Table):
        """Per block of texts: its parts, and places and hashes of windows with a repeated suffix."""
        keys = np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(x.as_py(), np.uint64) for b, x in zip(known.column("bucket").to_pylist(), known.column("again"), strict=True)
            if b == _SUFFIXES)])
        for lo, hi, data, offsets in text_blocks(texts.combine_chunks(), BLOCK_BYTES):
            at, least, _, _ = _windows(data, offsets, size)
            at = at[keys[np.minimum(np.searchsorted(keys, least), len(keys) - 1)] == least] if len(keys) else at[:0]
            yield lo, hi, data, offsets, at.astype(np.min_scalar_type(len(data))), range_hashes(_BYTE_CODES[data], at, at + size)

    def send(docs: pa.Table, known: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.Table.from_batches([pack(np.zeros(0, np.uint64), 0, pieces)])
        hashes = np.concatenate([x[5] for x in possible(docs.column("text"), known)])
        return pa.Table.from_batches([pack(hashes, docs.column("piece")[0].as_py(), pieces)])

    def remove(docs: pa.Table, answer: pa.Table) -> pa.Table:
        blocks, hashes = [], [np.zeros(0, np.uint64)]
        for *block, found in possible(docs.column("text"), answer) if docs.num_rows else ():
            blocks.append(block)
            hashes.append(found)
        hashes = np.concatenate(hashes)  # the parts are let go
        bits = answer.filter(pa.array([b != _SUFFIXES for b in answer.column("bucket").to_pylist()], pa.bool_()))
        again = unpack(hashes, bits, pieces)
        done, out = 0, []
        for lo, hi, data, offsets, at in blocks:
            gone = covered(at[again[done:done + len(at)]], size, len(data))
            done += len(at)
            removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
            out.append(pa.record_batch({
                "doc_id": docs.column("doc_id").combine_chunks()[lo:hi].cast(pa.int64()),
                "n_bytes": pa.array(np.diff(offsets), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64()),
                "removed": runs(gone, offsets), "kept": chosen_bytes(data, ~gone, offsets)}))
        return pa.Table.from_batches(out, schema=_SCHEMA)

    answers = find_repeats(cut.groupBy("piece").cogroup(known.groupBy("piece")).applyInArrow(send, PACKED))
    return cut.groupBy("piece").cogroup(known.unionByName(answers).groupBy("piece")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings of the ``documents`` table: counts and the hash of what stays."""
    out = remove_repeated_strings(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
