"""Mining phrases whose words occur together more often than chance, by prefix-free parsing.

Texts are cut into chunks where their content says so: at every place where the
hash of the next four words is divisible by a constant. Copied passages fall
into equal chunks, wherever they stand. Neighbouring chunks overlap by those
four words, so every phrase of up to five words lies within a chunk. The
distinct chunks with their frequencies are the dictionary, and phrases are
counted in it: each distinct chunk once, weighted by its frequency. A chunk
counts only the phrases that begin before its overlap with the next one.

A phrase can only be frequent if its words and word pairs are. So these are
totalled first. Each part of the dictionary sends their counts under 128-bit
codes to the range of codes they fall into. It hears back which totals are high
enough, and one part for each phrase gets the total, since the text has to be
reported only once. Longer phrases made of frequent pairs are then totalled in
the same way. Among n different phrases, two share a code with a probability of
about n**2 / 2**129.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.text_blocks import (
    lower_ascii,
    mix,
    pieces_of,
    staged,
    text_blocks,
    window_hashes,
    word_codes,
    word_ranges,
)
from dockline.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
OVERLAP = MAX_WORDS - 1
# Words in a chunk on average.
CHUNK_WORDS = 64
PIECE_BYTES = 12 << 20
# Chunk bytes gathered in a task before their counts are passed on.
GATHERED_BYTES = 32 << 20

_BREAK = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_OTHER_BYTES = np.random.default_rng(3).permutation(256).astype(np.uint8)
_GAP = _BREAK | np.isin(np.arange(256), [32, 9])


def parse(docs: DataFrame) -> DataFrame:
    """``lang, chunk, last, n``: the chunks of all texts in lower case (A-Z only), with partial counts.

    ``last`` marks the end of a text, where no other chunk follows.
    """
    def run(batches):
        found: Counter[tuple[str, bytes, bool]] = Counter()
        size = 0

        def flush():
            rows = list(found)
            table = pa.record_batch({
                "lang": pa.array([r[0] for r in rows], pa.string()), "chunk": pa.array([r[1] for r in rows], pa.binary()),
                "last": pa.array([r[2] for r in rows], pa.bool_()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return table

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lo, hi, data, offsets in text_blocks(batch.column("text")):
                data = lower_ascii(data)
                starts, ends, first = word_ranges(data, offsets, _GAP)
                triggers = np.flatnonzero(window_hashes(word_codes(data, starts, ends), OVERLAP) % np.uint64(CHUNK_WORDS) == 0)
                text, size = data.tobytes(), size + len(data)
                for row in np.flatnonzero(np.diff(first)).tolist():
                    a, b = first[row], first[row + 1]
                    cut = triggers[np.searchsorted(triggers, a, "right"):np.searchsorted(triggers, b - OVERLAP)]
                    froms = starts[np.concatenate([[a], cut])].tolist()
                    tos = ends[np.concatenate([cut + OVERLAP - 1, [b - 1]])].tolist()
                    lang = langs[lo + row]
                    found.update((lang, text[i:j], False) for i, j in zip(froms[:-1], tos[:-1], strict=True))
                    found[lang, text[froms[-1]:tos[-1]], True] += 1
                if size >= GATHERED_BYTES:
                    yield flush()
                    size = 0
        yield flush()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text") \
        .mapInArrow(run, "lang string, chunk binary, last boolean, n long")


class _Dictionary:
    """The distinct chunks of one part of the dictionary, all of one language."""

    def __init__(self, rows: pa.Table, lang: str):
        chunks = rows.group_by(["chunk", "last"]).aggregate([("n", "sum")]).combine_chunks()
        text = chunks.column("chunk").combine_chunks().cast(pa.large_binary())
        data = np.frombuffer(text.buffers()[2], np.uint8)
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        starts, ends, first = word_ranges(data, offsets, _GAP)
        size = np.diff(first)
        # Each word by its number in a list of distinct words.
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        at = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        self.words = coded.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        # How often a phrase that begins at a word counts: not at all in the overlap with the next chunk.
        self.weight = np.repeat(chunks.column("n_sum").to_numpy(), size)
        open_end = np.repeat(~chunks.column("last").to_numpy(), size)
        self.weight[open_end & (np.arange(len(starts)) >= np.repeat(first[1:], size) - OVERLAP)] = 0
        # Words that go on with the next word in the same piece of text.
        breaks = np.cumsum(np.concatenate([[0], _BREAK[data]]))
        self.joined = np.zeros(len(starts), bool)
        self.joined[:-1] = breaks[starts[1:]] == breaks[ends[:-1]]
        self.joined[first[1:][size > 0] - 1] = False
        self.code = self._codes(lang)

    def _codes(self, lang: str) -> np.ndarray:
        """A code of two 64-bit numbers for each distinct word in this language."""
        before = pa.scalar(lang.encode() + b" ", pa.large_binary())
        named = pc.binary_join_element_wise(before, self.words, pa.scalar(b"", pa.large_binary()))
        data = np.frombuffer(named.buffers()[2], np.uint8)
        at = np.frombuffer(named.buffers()[1], np.int64)[:len(named) + 1]
        return np.stack([word_codes(data, at[:-1], at[1:]), word_codes(_OTHER_BYTES[data], at[:-1], at[1:])], 1)

    def _longer(self, at: np.ndarray, number: np.ndarray, codes: np.ndarray, size: int) -> tuple[_Phrases, np.ndarray]:
        """The distinct phrases of ``size`` words at ``at``, where ``number`` tells the phrase of one word less; then theirs."""
        next_word = self.word[at + size - 1]
        keys = number[at] << 32 | next_word
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=-1) != 0
        first = np.flatnonzero(new)
        place = at[order[first]]
        counts = np.add.reduceat(self.weight[at][order], first) if len(first) else np.zeros(0, np.int64)
        numbers = np.full(len(self.word), -1)
        numbers[at[order]] = np.cumsum(new) - 1
        codes = mix(codes[number[place]] * np.uint64(3) + self.code[self.word[place + size - 1]])
        return _Phrases(np.full(len(place), size), place, codes, counts), numbers

    def short_phrases(self) -> tuple[_Phrases, np.ndarray]:
        """All words and pairs of words; then the number of the pair that begins at each word, or -1."""
        n = len(self.words)
        place = np.zeros(n, np.int64)
        place[self.word] = np.arange(len(self.word))
        counts = np.bincount(self.word, self.weight, n).astype(np.int64)
        pairs, pair = self._longer(np.flatnonzero(self.joined), self.word, self.code, 2)
        return _Phrases(np.ones(n, np.int64), place, self.code, counts).with_more(pairs), np.where(pair < 0, -1, pair + n)

    def long_phrases(self, short: _Phrases, pair: np.ndarray, high: np.ndarray) -> _Phrases:
        """All phrases of 3 to 5 words whose pairs are marked as ``high``."""
        linked = (pair >= 0) & high[pair]
        at, number, codes, out = np.flatnonzero(linked), pair, short.codes, short.none()
        for size in range(3, MAX_WORDS + 1):
            at = at[at + size - 2 < len(linked)]
            at = at[linked[at + size - 2]]
            found, number = self._longer(at, number, codes, size)
            codes, out = found.codes, out.with_more(found)
        return out

    def texts(self, phrases: _Phrases, chosen: np.ndarray, size: int) -> pa.Array:
        """The chosen phrases, all of ``size`` words, with single spaces."""
        words = [self.words.take(pa.array(self.word[phrases.place[chosen] + i])) for i in range(size)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


class _Phrases(NamedTuple):
    """Distinct phrases: their words, where one of them stands, code and count."""

    size: np.ndarray
    place: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def with_more(self, other: _Phrases) -> _Phrases:
        return _Phrases(*(np.concatenate(pair) for pair in zip(self, other, strict=True)))

    def none(self) -> _Phrases:
        return _Phrases(*(column[:0] for column in self))

    def ranges(self, buckets: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
        """An order by code, the buckets of equal ranges the codes fall into, and the part of the order in each."""
        order = np.argsort(self.codes[:, 0])
        bucket = ((self.codes[order, 0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**63)))
        ends = np.append(first, len(order))[1:]
        return order, bucket[first].astype(np.int64), list(zip(first, ends, strict=True))

    def pack(self, lang: str, piece: int, buckets: int) -> pa.Table:
        """The rows that one part of the dictionary sends, one for each bucket."""
        order, bucket, cuts = self.ranges(buckets)
        codes, counts = self.codes[order], self.counts[order]
        return pa.table({
            "lang": pa.array([lang] * len(bucket), pa.string()), "piece": pa.array([piece] * len(bucket), pa.int64()),
            "bucket": pa.array(bucket, pa.int64()), "codes": pa.array([codes[a:b].tobytes() for a, b in cuts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint8 if counts[a:b].max() < 256 else np.int64).tobytes() for a, b in cuts],
                               pa.binary())})

    def unpack(self, answer: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases are frequent, and the totals of those that this part has to report (else 0)."""
        order, bucket, cuts = self.ranges(buckets)
        high, totals = np.zeros(len(order), bool), np.zeros(len(order), np.int64)
        for b, bits, sums in zip(*(answer.column(c).to_pylist() for c in ("bucket", "high", "totals")), strict=True):
            own = order[slice(*cuts[int(np.searchsorted(bucket, b))])]
            own = own[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)]
            high[own], totals[own] = True, np.frombuffer(sums, np.int64)
        return high, totals


_SENT = "lang string, piece long, bucket long, codes binary, counts binary"
_TOTALS = "lang string, piece long, bucket long, high binary, totals binary"
_COUNTED = "lang string, phrase string, words int, n long"


def _total(sent: DataFrame, min_count: int) -> DataFrame:
    """For each row sent with a frequent phrase: a bit per phrase and, for the set ones, the total or 0 (see ``unpack``)."""
    def total(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64).reshape(-1, 2) for x in rows.column("codes").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint8 if len(x) == len(p) else np.int64)
                                 for x, p in zip(rows.column("counts").to_pylist(), parts, strict=True)]).astype(np.int64)
        codes = np.concatenate(parts)
        order = np.lexsort((codes[:, 1], codes[:, 0]))
        ranked = codes[order]
        first = np.flatnonzero(np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)]))
        sums = np.add.reduceat(counts[order], first)
        high, totals = np.empty(len(codes), bool), np.zeros(len(codes), np.int64)
        high[order] = np.repeat(sums >= min_count, np.diff(np.append(first, len(codes))))
        totals[order[first]] = sums
        ends = np.cumsum([len(p) for p in parts])
        cuts = [slice(e - len(p), e) for p, e in zip(parts, ends, strict=True)]
        keep = [bool(high[c].any()) for c in cuts]
        cuts = [c for c, k in zip(cuts, keep, strict=True) if k]
        return pa.table({**{c: rows.column(c).filter(pa.array(keep)) for c in ("lang", "piece", "bucket")},
                         "high": pa.array([np.packbits(high[c]).tobytes() for c in cuts], pa.binary()),
                         "totals": pa.array([totals[c][high[c]].tobytes() for c in cuts], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(total, _TOTALS)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of 1 to 5 words that occur ``min_count`` times in a language.

    The phrase of no words stands for the number of all words of the language.
    """
    pieces = pieces_of(docs, piece_bytes)
    chunks = parse(docs).withColumn("piece", F.pmod(F.xxhash64("chunk"), F.lit(pieces)))
    parts = chunks.groupBy("lang", "piece")

    def send_short(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lang, piece = key[0].as_py(), key[1].as_py()
        return _Dictionary(rows, lang).short_phrases()[0].pack(lang, piece, pieces)

    def send_long(key: tuple[pa.Scalar, ...], rows: pa.Table, answer: pa.Table) -> pa.Table:
        lang, piece = key[0].as_py(), key[1].as_py()
        part = _Dictionary(rows, lang)
        short, pair = part.short_phrases()
        return part.long_phrases(short, pair, short.unpack(answer, pieces)[0]).pack(lang, piece, pieces)

    def report(key: tuple[pa.Scalar, ...], rows: pa.Table, answer: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        part = _Dictionary(rows, lang)
        short, pair = part.short_phrases()
        of_short = answer.column("short")
        high, totals = short.unpack(answer.filter(of_short), pieces)
        long = part.long_phrases(short, pair, high)
        phrases = short.with_more(long)
        totals = np.concatenate([totals, long.unpack(answer.filter(pc.invert(of_short)), pieces)[1]])
        out = [(pa.array([""]), np.array([part.weight.sum()]))]
        for size in range(1, MAX_WORDS + 1):
            chosen = np.flatnonzero((phrases.size == size) & (totals > 0))
            out.append((part.texts(phrases, chosen, size), totals[chosen]))
        return pa.concat_tables([pa.table({
            "lang": pa.array([lang] * len(text), pa.string()), "phrase": text,
            "words": pa.array(np.full(len(text), words, np.int32)), "n": pa.array(counts, pa.int64())})
            for words, (text, counts) in enumerate(out)])

    short = staged(_total(parts.applyInArrow(send_short, _SENT), min_count), "short-phrases")
    long = _total(parts.cogroup(short.groupBy("lang", "piece")).applyInArrow(send_long, _SENT), min_count)
    answers = short.withColumn("short", F.lit(True)).unionByName(long.withColumn("short", F.lit(False)))
    counted = parts.cogroup(answers.groupBy("lang", "piece")).applyInArrow(report, _COUNTED)
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The phrases of each language whose parts occur together most above chance.

    Words are runs of characters other than space and tab; a phrase has 2 to 5
    of them and never crosses one of ``.,;:!?`` or a line break. For each way to
    cut a phrase in two, with ``a`` its count, ``l`` and ``r`` those of its parts
    and ``n`` the words of the language, the score is ``floor(1000 a n / (l r))``;
    the lowest counts, and of equal ones the cut after the fewest words. A phrase
    that only ever occurs inside a longer one is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top`` of each
    language (null: ``und``), by score, ``a`` and phrase. Null and empty texts have
    no words; every row counts, also a repeated one; other columns are ignored.
    """
    counts = staged(phrase_counts(docs, min_count, piece_bytes), "phrase-counts")
    part = counts.select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w")) \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", "words", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"),
                F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))
    cuts = staged(cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"]),
                  "phrase-cuts")
    # A phrase always extended by the same word is inside that longer one wherever it occurs.
    inside = cuts.where("k = 1 AND r = a").select("lang", F.col("rest").alias("phrase")).unionByName(
        cuts.where("k = words - 1 AND l = a").select("lang", F.col("first").alias("phrase"))).distinct()
    totals = counts.where("words = 0").select("lang", "n")
    exact = "decimal(18,0)"
    score = F.expr(f"(cast(a AS {exact}) * cast(n AS {exact}) * 1000BD) div (cast(l AS {exact}) * cast(r AS {exact}))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(least).join(inside, ["lang", "phrase"], "left_anti")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # First within shares of each language, so that no task sorts all phrases of one.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = ranked.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in the ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
