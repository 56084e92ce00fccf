"""Finding benchmark items inside documents, also when their parts are reordered.

Runs of four tokens that a document shares with a benchmark item are the seeds;
Spark joins them, on each item's rarest seeds only, so that a common phrase
pairs nothing. For each pair with enough seeds, greedy string tiling marks
the longest run of tokens common to both that is not yet marked, found by
running Karp-Rabin hashes, and repeats until no run of four is left. The share
of the item's tokens under tiles decides, whatever order the tiles have in the
document.

Tokens are runs of letters, digits and characters beyond ASCII, in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.text_blocks import staged, text_blocks, window_hashes, word_codes, word_ranges
from dockline.sources.tables import read_table

SEED_TOKENS = 4
MIN_COVERAGE = 0.6
# Seeds of the benchmark are broadcast up to this number of rows (16 bytes each), and joined by shuffle beyond it.
BROADCAST_SEEDS = 1_000_000

_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def token_codes(column: pa.Array):
    """Blocks of a column: first row, last row + 1, token codes, first token of each row."""
    for lo, hi, data, offsets in text_blocks(pc.utf8_lower(column)):
        starts, ends, first = word_ranges(data, offsets, _SEPARATOR)
        yield lo, hi, word_codes(data, starts, ends), first


def _seeds(table: DataFrame, key: str) -> DataFrame:
    """One row per run of SEED_TOKENS tokens: ``key``, its hash and its place."""
    def cut(batches):
        for batch in batches:
            ids = batch.column(key).cast(pa.int64())
            for lo, hi, codes, first in token_codes(batch.column("text")):
                hashes = window_hashes(codes, SEED_TOKENS)
                row = np.repeat(np.arange(hi - lo), np.diff(first))[:len(hashes)]
                at = np.flatnonzero(np.arange(len(hashes)) + SEED_TOKENS <= first[row + 1])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, hi - lo).take(pa.array(row[at])), pa.array(hashes[at].view(np.int64)),
                     pa.array((at - first[row[at]]).astype(np.int32))], [key, "seed", "place"])

    return table.select(key, "text").mapInArrow(cut, f"{key} long, seed long, place int")


def tiled_tokens(item: np.ndarray, text: np.ndarray, shortest: int = SEED_TOKENS) -> np.ndarray:
    """Which tokens of ``item`` greedy string tiling covers with tiles from ``text``."""
    marked, used = np.zeros(len(item), bool), np.zeros(len(text), bool)

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unmarked runs of this length in both, and their hashes."""
        out = []
        for codes, taken in ((item, marked), (text, used)):
            hashes = window_hashes(codes, length)
            blocked = np.concatenate([[0], np.cumsum(taken)])
            free = np.flatnonzero(blocked[length:] == blocked[:len(hashes)]) if len(hashes) else np.zeros(0, np.int64)
            out += [free, hashes[free]]
        both = np.isin(out[1], out[3])
        return out[0][both], out[1][both], out[2], out[3]

    longest = min(len(item), len(text))
    while longest >= shortest:
        lo, hi = shortest - 1, longest  # the longest length with a common run, by bisection
        while lo < hi:
            middle = (lo + hi + 1) // 2
            lo, hi = (middle, hi) if len(common(middle)[0]) else (lo, middle - 1)
        longest = lo
        if longest < shortest:
            break
        starts, hashes, places, others = common(longest)
        for start, code in zip(starts, hashes, strict=True):
            if marked[start:start + longest].any():
                continue
            for place in places[others == code]:
                if not used[place:place + longest].any():
                    marked[start:start + longest] = used[place:place + longest] = True
                    break
    return marked


def _near_seeds(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The tokens of ``text`` in runs it shares with ``item``; one foreign code stands for each gap."""
    hits = np.flatnonzero(np.isin(window_hashes(text, SEED_TOKENS), window_hashes(item, SEED_TOKENS)))
    shared = np.zeros(len(text) + 1, bool)
    for i in range(SEED_TOKENS):
        shared[hits + i] = True
    keep = shared | np.concatenate([[False], shared[:-1]])
    codes = np.append(text, np.uint64(0))
    codes[~shared] = 0  # no token has this code, except with a probability of 2**-64
    return codes[keep]


def _telling_seeds(seeds: DataFrame, held: DataFrame) -> DataFrame:
    """For each item its rarest seeds, at least one of which every document that covers enough of it holds.

    An item's most frequent seeds are left out as long as the tokens under all
    of them stay below MIN_COVERAGE: they alone cannot make a match.
    """
    def choose(table: pa.Table) -> pa.Table:
        place, uses = table.column("place").to_numpy(), table.column("uses").to_numpy()
        under = np.zeros(int(place.max()) + SEED_TOKENS, bool)
        order = np.lexsort((place, -uses))
        n, left_out = 0, 0
        for at in place[order]:
            n += SEED_TOKENS - int(under[at:at + SEED_TOKENS].sum())
            if n / len(under) >= MIN_COVERAGE:
                break
            under[at:at + SEED_TOKENS] = True
            left_out += 1
        return table.select(["item", "seed"]).take(pa.array(order[left_out:]))

    uses = held.groupBy("seed").agg(F.count("*").alias("uses"))
    return seeds.join(uses, "seed", "left").select("item", "seed", "place", F.coalesce("uses", F.lit(0)).alias("uses")) \
        .groupBy("item").applyInArrow(choose, "item long, seed long").distinct()


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, n_tokens, n_tiled, coverage``.

    ``n_tokens`` counts the item's tokens, ``n_tiled`` those under tiles; a pair
    is returned once if ``coverage`` is at least MIN_COVERAGE. Null or empty
    texts, items of fewer than four tokens and rows without an id match
    nothing. Where an id repeats, the best of its rows counts. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", F.col("text").alias("item_text")).distinct()
    seeds = staged(_seeds(items.withColumnRenamed("item_text", "text"), "item"), "item-seeds")
    known = seeds.select("seed").distinct()
    few = seeds.count() <= BROADCAST_SEEDS
    held = staged(_seeds(docs, "doc_id").select("doc_id", "seed").join(F.broadcast(known) if few else known, "seed"), "held-seeds")
    likely = held.join(_telling_seeds(seeds, held), "seed").select("doc_id", "item").distinct()
    places = likely.join(held, "doc_id").join(seeds, ["item", "seed"]).groupBy("doc_id", "item").agg(F.collect_set("place").alias("places"))
    # The places say which of the item's tokens a tile can cover at all.
    possible = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + SEED_TOKENS - 1)))))
    lengths = seeds.groupBy("item").agg((F.max("place") + SEED_TOKENS).alias("length"))
    # Written, so that Spark knows its size: while it is small, it goes to the documents and no text is shuffled.
    pairs = staged(places.join(lengths, "item").where(possible >= MIN_COVERAGE * F.col("length")).select("doc_id", "item"), "likely-pairs")

    def tile(batches):
        for batch in batches:
            texts, parts = [], []
            for column, out in ((batch.column("text"), texts), (batch.column("item_text"), parts)):
                for _, _, codes, first in token_codes(column):
                    out += [codes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            tiled = [int(tiled_tokens(i, _near_seeds(i, t)).sum()) for i, t in zip(parts, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array([len(i) for i in parts], pa.int64()),
                 pa.array(tiled, pa.int64())], ["doc_id", "item_id", "n_tokens", "n_tiled"])

    found = docs.join(pairs, "doc_id").join(items, "item") \
        .select(F.col("doc_id").cast("long"), F.col("item_id").cast("long"), "text", "item_text") \
        .mapInArrow(tile, "doc_id long, item_id long, n_tokens long, n_tiled long")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct((F.col("n_tiled") / F.col("n_tokens")).alias("coverage"),
                                                                 "n_tokens", "n_tiled")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_tokens", "best.n_tiled", "best.coverage") \
        .where(F.col("coverage") >= MIN_COVERAGE)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns and rows without an id stay."""
    found = contaminated_pairs(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated_pairs(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
