"""Language identification with one Bloom filter for all languages.

Three-letter sequences are counted per language over all labelled training
documents. A language's profile is made of the sequences that it uses about as
often as any other language does. All profiles go into one bit-sliced Bloom
filter: each cell holds one bit per language, and combining a sequence's cells
gives the set of languages that contain it. For a document Spark counts, per
language, the sequences whose set has it, takes off what false positives of
that filter slice account for, and the largest count decides.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.text_blocks import mix, staged
from dockline.sources.tables import read_table

HASHES = 3
# The filter has at least this many cells, and eight or more for each sequence of the largest profile.
MIN_CELLS = 1 << 18
# A sequence needs this share of a language's uses. The shares sum to one, so no profile can exceed a million.
MIN_SHARE = 1e-6
# A sequence belongs to every language that uses it at least this often relative to its heaviest user.
RELATIVE_USE = 0.3
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """The code point itself for letters, a space for all else."""
    table = np.full(0x110000, 32, np.int64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    table[letters] = letters
    return table


def sequences(text: str) -> np.ndarray:
    """The three-letter sequences of a text, in lower case, packed into 63 bits each.

    All that is not a letter counts as a space; sequences need a letter in the middle.
    """
    points = _letters()[np.frombuffer(f" {text} ".lower().encode("utf-32-le"), np.uint32)]
    middle = points[1:-1] != 32
    return ((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])[middle]


def count_sequences(docs: DataFrame) -> DataFrame:
    """How often each language uses each sequence: ``lang, seq, n``."""
    def count(batches):
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                own = np.flatnonzero(langs == lang)
                for lo in range(0, len(own), 200):
                    seq, n = np.unique(np.concatenate([sequences(texts[i]) for i in own[lo:lo + 200]]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seq), pa.string()), pa.array(seq, pa.int64()),
                                                      pa.array(n, pa.int64())], ["lang", "seq", "n"])

    return docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang") \
        .mapInArrow(count, "lang string, seq long, n long").groupBy("lang", "seq").agg(F.sum("n").alias("n"))


def cells_of(seq: np.ndarray, cells: int) -> np.ndarray:
    """The HASHES cells of each sequence, one row a hash; ``cells`` is a power of two."""
    h = mix(seq.astype(np.uint64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(cells - 1) for i in range(HASHES)]).astype(np.int64)


class LanguageFilter:
    """The bit-sliced Bloom filter of all profiles: a row for each cell, a bit for each language."""

    def __init__(self, languages: list[str], cells: np.ndarray):
        self.languages, self.cells = languages, cells
        filled = np.array([np.count_nonzero(cells[:, i // 8] & np.uint8(1 << i % 8)) for i in range(len(languages))]) / len(cells)
        self.false_positives = filled**HASHES

    def _bits(self, masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(masks, axis=1, count=len(self.languages), bitorder="little")

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language and the share of sequences that speak for it; ties go to the first by name."""
        seq = sequences(text or "")
        if not len(seq) or not self.languages:
            return UNKNOWN, 0.0
        count = np.zeros(len(self.languages))
        for lo in range(0, len(seq), 1 << 16):
            masks = np.bitwise_and.reduce(self.cells[cells_of(seq[lo:lo + (1 << 16)], len(self.cells))], axis=0)
            count += self._bits(masks).sum(axis=0)
        share = (count / len(seq) - self.false_positives) / np.maximum(1 - self.false_positives, 1e-9)
        best = int(share.argmax())
        return self.languages[best], float(np.clip(share[best], 0, 1))


def profiles(counts: DataFrame) -> DataFrame:
    """The typical sequences of each language, from ``lang, seq, n``: ``lang, seq``."""
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= MIN_SHARE)
    return share.withColumn("most", F.max("share").over(Window.partitionBy("seq"))) \
        .where(F.col("share") >= RELATIVE_USE * F.col("most")).select("lang", "seq")


def build_filter(typical: DataFrame) -> LanguageFilter:
    """The filter of all profiles ``lang, seq``. Spark sets the bits; the driver gets the finished cells."""
    sizes = {r.lang: r["count"] for r in typical.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    number = {lang: i for i, lang in enumerate(languages)}
    n_cells = max(MIN_CELLS, 1 << (8 * max(sizes.values(), default=0) - 1).bit_length()) if sizes else MIN_CELLS

    def set_bits(batches):
        for batch in batches:
            at = cells_of(batch.column("seq").to_numpy(), n_cells)
            lang = np.tile(np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64), HASHES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.ravel()), pa.array(lang // 8), pa.array(np.left_shift(1, lang % 8))], ["cell", "slice", "bits"])

    cells = np.zeros((n_cells, (len(languages) + 7) // 8), np.uint8)
    bits = typical.mapInArrow(set_bits, "cell long, slice long, bits long").groupBy("cell", "slice").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells[bits.column("cell").to_numpy(), bits.column("slice").to_numpy()] = bits.column("bits").to_numpy()
    return LanguageFilter(languages, cells)


def learn(docs: DataFrame) -> LanguageFilter:
    """Fit the filter on all documents with a text and a ``lang``."""
    counts = staged(count_sequences(docs), "sequence-counts")
    return build_filter(staged(profiles(counts), "language-profiles"))


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``.

    A text that is null, empty or without letters is ``und`` with score 0, as
    is every text if no language was learned. Only the text is read; repeated
    rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # at most 8 MB for every eight languages

    def predict(batches):
        for batch in batches:
            found = [shared.value.decide(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, by the checksum of their id, kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of the ``documents`` table, learned from three quarters of it."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
