"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct five-word shingles, A-Z in lower case
(fewer words: the whole sequence is one shingle; no word: the empty set).
Each set is hashed into 256 buckets, and a bucket keeps its least hash in
compressed form: the number of leading zeros and ten bits of mantissa. An
empty bucket borrows from a filled one in an order that is the same for every
document, so that small sets collide as often as large ones.

Bands of five registers propose links: two sets of similarity 0.75 share no
band with a probability of one in a million. Proposed links pass an estimate of
the similarity, corrected for registers that agree by chance, and are then
confirmed on the full sets.

Groups of near copies are never expanded into all pairs. In each band bucket
every set is first compared with two members only. What these links leave in
different components is then compared across components inside blocks of the
bucket, and only links that join two components leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.link_groups import group_labels
from dockline.llm.text_blocks import (
    lower_ascii,
    mix,
    range_hashes,
    staged,
    text_blocks,
    window_hashes,
    word_codes,
    word_ranges,
)
from dockline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 256
BAND_ROWS = 5
MANTISSA_BITS = 10
# Members of a band bucket that one task compares with one another.
BLOCK_MEMBERS = 1024
# Five standard deviations of the estimate at the threshold.
ESTIMATE_MARGIN = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5

_WIDTH_BITS = 56  # of the hash, below the eight that pick the bucket
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_WIDTH_BITS)
_BORROW_ORDER = np.random.default_rng(11).random((REGISTERS, REGISTERS), np.float32)
_BANDS = np.arange(REGISTERS // BAND_ROWS * BAND_ROWS).reshape(-1, BAND_ROWS)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS):
    """The sorted distinct shingle hashes of every text in a column, in order."""
    for _, _, data, offsets in text_blocks(column):
        data = lower_ascii(data)
        starts, ends, first = word_ranges(data, offsets)
        codes = word_codes(data, starts, ends)
        windows = window_hashes(codes, size)
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            if hi - lo >= size:
                yield np.unique(windows[lo:hi - size + 1])
            elif hi > lo:
                yield range_hashes(codes[lo:hi], np.array([0]), np.array([hi - lo]))
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty sorted set of hashes."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.flatnonzero(np.diff(first, append=len(shingles)))
    rest = shingles[first[filled]] - _EDGES[filled]
    bits = np.frexp(rest.astype(np.float64))[1]  # position of the leading one
    shift = np.maximum(bits - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (rest >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    value = ((_WIDTH_BITS - bits + 1).astype(np.uint64) << np.uint64(MANTISSA_BITS)) | mantissa
    if len(filled) < REGISTERS:
        out = value[np.argmin(_BORROW_ORDER[:, filled], axis=1)]
        out[filled] = value
        return out.astype(np.uint16)
    return value.astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for each row of registers."""
    bands = sketches[:, _BANDS].astype(np.uint64)
    keys = np.broadcast_to(np.arange(len(_BANDS), dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i] + np.uint64(1))
    return keys


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimate of rows of registers, less the agreements expected by chance.

    Two independent registers agree in their leading zeros with probability
    one third and then in their mantissa with 2**-MANTISSA_BITS.
    """
    agree = (a == b).mean(axis=1)
    chance = 2.0**-MANTISSA_BITS / 3
    return np.maximum(0, (agree - chance) / (1 - chance))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: shingle count, an id shared by equal sets, registers and band keys.

    ``node`` is null for a document without words, which is linked with nothing.
    """
    def sketch(batches):
        for batch in batches:
            counts, nodes, blobs, keys = [], [], [], []
            for s in shingle_sets(batch.column("text")):
                counts.append(len(s))
                if not len(s):
                    nodes.append(None)
                    blobs.append(None)
                    keys.append(None)
                    continue
                regs = registers(s)
                nodes.append(node_of(s))
                blobs.append(regs.tobytes())
                keys.append(band_keys(regs[None])[0].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                pa.array(blobs, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, sketch binary, bands array<long>")


def node_of(shingles: np.ndarray) -> int:
    """The id that documents with this set share."""
    return int(range_hashes(shingles, np.array([0]), np.array([len(shingles)])).view(np.int64)[0])


def full_sets(docs: DataFrame) -> DataFrame:
    """``node`` and the whole shingle set, as packed bytes, of each document."""
    def pack(batches):
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "shingles"])

    return docs.select("text").mapInArrow(pack, "node long, shingles binary")


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets of hashes reach the similarity."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both)


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose full sets are similar enough."""
    def side(table, key, name):
        return table.select(F.col("node").alias(key), F.col(name).alias(f"{name}_{key}"))

    def estimate(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("sketch_a", "sketch_b"))
            near = estimated_similarity(a, b) >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(near))

    def confirm(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                keep.append(_alike(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = pairs.join(side(sketches, "a", "sketch"), "a").join(side(sketches, "b", "sketch"), "b") \
        .mapInArrow(estimate, "a long, b long")
    return near.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b") \
        .mapInArrow(confirm, "a long, b long")


def _joining_links(table: pa.Table) -> pa.Table:
    """Labels of the components that similar pairs of one block of a band bucket join.

    A pair that shares several bands is compared in the first of them only.
    """
    label, block = (table.column(c).to_numpy() for c in ("label", "block"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
    size = np.array([len(s) for s in sets])
    regs = np.stack([registers(s) for s in sets])
    keys = band_keys(regs).view(np.int64)
    band = int(np.flatnonzero(keys[0] == table.column("key")[0].as_py())[0])
    across = table.column("i")[0] != table.column("j")[0]
    values, label = np.unique(label, return_inverse=True)
    largest = np.bincount(label).argmax()
    joined = np.arange(len(values))
    found = []
    for x in np.flatnonzero(label != largest):
        near = (label != label[x]) & ((label == largest) | (np.arange(len(label)) > x))
        near &= 100 * np.minimum(size, size[x]) >= SIMILARITY_PERCENT * np.maximum(size, size[x])
        if across:
            near &= block != block[x]
        at = np.flatnonzero(near)
        at = at[(keys[at] == keys[x]).argmax(axis=1) == band]
        at = at[estimated_similarity(regs[at], regs[x]) >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN]
        for y in at:
            if joined[label[x]] != joined[label[y]] and _alike(sets[x], sets[y]):
                joined[joined == joined[label[y]]] = joined[label[x]]
                found.append((values[label[x]], values[label[y]]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by chains of similar shingle sets.

    Returns ``doc_id, n_shingles, component_id, kept``: the least id of the
    group, and whether this row has it. Null or empty texts form no group.
    Rows without an id take part, but never name a group; a group without any
    id has a null ``component_id`` and stays. Rows that repeat an id are each
    judged on their own text. Other columns are ignored.
    """
    sketched = staged(sketch_documents(docs), "sketches")
    bands = sketched.where(F.col("node").isNotNull()).select("node", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")) \
        .where(F.col("low") < F.col("high"))
    members = staged(bands.join(shared, "key").distinct(), "band-members")

    nodes = members.select("node").distinct()
    sketches = sketched.join(nodes, "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    ids = sketches.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(ids.withColumnRenamed("doc_id", "_id"), F.expr("doc_id <=> _id"), "left_semi")
    sets = staged(full_sets(texts).join(nodes, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")

    stars = members.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = staged(_similar(stars, sketches, sets), "links")
    labels = group_labels(found).withColumnRenamed("id", "node")

    labelled = members.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    parted = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")) \
        .where("low < high").select("key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    blocks = labelled.join(parted, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("key", "node", "label", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    more = staged(blocks.join(sets, "node").groupBy("key", "i", "j").applyInArrow(_joining_links, "a long, b long"), "links")
    wider = group_labels(more).select(F.col("id").alias("label"), F.col("label").alias("wider"))

    grouped = sketched.select("doc_id", "n_shingles", "node").join(labels, "node", "left") \
        .withColumn("label", F.coalesce("label", "node")).join(wider, "label", "left") \
        .withColumn("label", F.coalesce("wider", "label"))
    least = grouped.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc_id").alias("component_id"))
    out = grouped.join(least, "label", "left")
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group keeps another one; all columns stay.

    Rows without an id stay, as do all rows that repeat the kept id.
    """
    dropped = near_duplicate_groups(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
