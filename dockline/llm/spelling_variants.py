"""Grouping the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. A word whose near words include a much more frequent one is taken as
a variant of it.

Near words are found by scanning sorted lists. For every word, the cells of the
edit matrix near its diagonal are kept for each letter of the current list word;
the next list word reuses them as far as it shares its first letters (the LCP),
and all words that share a beginning already more than one edit away are
skipped. All words of a list are scanned for at the same time.

No list holds the whole vocabulary. Words one edit apart share their first or
their last half, so they meet in a list of words with that half in common. A
list that is still too long is divided in the same way by the letters left open,
down to one open letter, where the alphabet bounds it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.text_blocks import lower_ascii, staged, text_blocks

MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a variant of a near word at least this many times as frequent.
FORM_RATIO = 5
LIST_WORDS = 20_000
# Words counted in a task before their counts are passed on.
COUNTED_AT_ONCE = 400_000
_SCANNED_AT_ONCE = 100_000


def letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with all but A-Z, a-z and the letters U+00C0 to U+00FF turned into spaces."""
    low = data | np.uint8(32)
    latin = data == 0xC3  # the first of two bytes
    keep = (low >= 97) & (low <= 122) & (data < 128) | latin
    keep[1:] |= latin[:-1]
    return np.where(keep, data, np.uint8(32))


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: lower-cased (A-Z only) runs of Latin letters and how often they occur in all texts."""
    def count(batches):
        found: Counter[bytes] = Counter()

        def flush():
            table = pa.record_batch({"word": pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                     "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return table

        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                spaced = letters_only(lower_ascii(data))
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    found.update(spaced[a:b].tobytes().split())
                if len(found) >= COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _divide(lists: DataFrame) -> DataFrame:
    """Put each word into the lists of its list that also share the first or the last half of the open letters."""
    half = F.floor((F.col("longest") - F.col("head") - F.col("tail")) / 2).cast("int")
    ways = F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), F.col("below").alias("below")),
        F.struct(F.col("head").alias("head"), (F.col("tail") + half).alias("tail"),
                 F.least("below", F.col("head") + half).alias("below")))
    return lists.withColumn("way", F.explode(ways)).select("letters", "n", "longest", "way.*")


def _list_key() -> Column:
    """What the words of a list share: its measures, the first ``head`` and the last ``tail`` letters."""
    return F.concat(
        F.encode(F.concat_ws(",", "longest", "head", "tail", "below", F.lit("")), "ISO-8859-1"),
        F.substring("letters", F.lit(1), F.col("head")),
        F.substring("letters", F.length("letters") - F.col("tail") + 1, F.col("tail")))


def sorted_lists(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """Lists in which every near pair meets exactly once under the terms of ``_near_in_lists``.

    A list of measure ``longest`` is for pairs whose longer word has that many
    letters; ``below`` bounds the letters that a pair may share from the start,
    since pairs sharing more meet in another list.
    """
    letters = F.encode("word", "ISO-8859-1")  # one byte a letter, in code-point order
    size = F.length("word")
    lists = words.select(letters.alias("letters"), "n", F.explode(F.array(size, size + 1)).alias("longest")) \
        .select("*", F.lit(0).alias("head"), F.lit(0).alias("tail"), (F.col("longest") + 1).alias("below"))
    lists = _divide(lists).withColumn("list", _list_key())
    while True:
        too_long = lists.where(F.col("longest") - F.col("head") - F.col("tail") > 1) \
            .groupBy("list").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > list_words).select("list")
        too_long = staged(too_long, "long-lists")
        if too_long.isEmpty():
            return lists
        divided = _divide(lists.join(too_long, "list", "left_semi")).withColumn("list", _list_key())
        lists = staged(lists.join(too_long, "list", "left_anti").unionByName(divided), "word-lists")


class _Lists:
    """Rows of whole lists, sorted by list and letters: the open letters of each word."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        number = {c: rows.column(c).to_numpy() for c in ("n", "longest", "head", "tail", "below")}
        self.words = rows.column("letters").combine_chunks()
        self.n, self.longest, self.head, self.below = number["n"], number["longest"], number["head"], number["below"]
        self.size = pc.binary_length(self.words).to_numpy(zero_copy_only=False)
        ends = np.cumsum(self.size.astype(np.int64))
        self.data = np.append(np.frombuffer(b"".join(self.words.to_pylist()), np.uint8), np.uint8(0))
        self.start = ends - self.size + self.head
        self.open = self.size - self.head - number["tail"]
        key = rows.column("list").combine_chunks()
        same_list = pc.equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        # lcp[i]: open letters that words i - 1 and i share; -1 where a list begins and after the last one.
        self.lcp = np.full(len(key) + 1, -1)
        at = np.flatnonzero(same_list) + 1
        self.lcp[at] = self.shared(at - 1, at, self.open)

    def letter(self, word: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """A letter of each word, counted from its first open one; 0 outside of the ``size`` letters from there."""
        inside = (at >= 0) & (at < size[word])
        return np.where(inside, self.data[np.where(inside, self.start[word] + at, -1)], 0)

    def shared(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How many of those letters words ``a`` and ``b`` share from the start."""
        out = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        while len(going):
            d = out[going]
            one = self.letter(a[going], d, size)
            going = going[(one == self.letter(b[going], d, size)) & (one > 0)]
            out[going] += 1
        return out

    def next_less(self) -> np.ndarray:
        """For each place the next one with a smaller lcp."""
        last = len(self.lcp) - 1
        after = np.minimum(np.arange(last + 1) + 1, last)
        while True:
            on = np.flatnonzero((self.lcp[after] >= self.lcp) & (after < last))
            if not len(on):
                return after
            after[on] = after[after[on]]


def _near_in_lists(lists: _Lists) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart, each word scanning its list from its own place on."""
    lcp, after = lists.lcp, lists.next_less()
    # Cells (d, d-1), (d, d) and (d, d+1) of each word's edit matrix, d being the letters read of
    # the list word. At first these are the word's own letters, read without an edit.
    base = np.cumsum(lists.open + 2) - lists.open - 2
    cells = np.empty((int(base[-1] + lists.open[-1] + 2), 3), np.int8)
    cells[:] = 1, 0, 1
    word = np.flatnonzero(lcp[1:] >= 0)
    other = word + 1
    depth = lcp[other]
    found = []
    while len(word):
        at_end = depth == lists.open[other]
        left, mid, right = cells[base[word] + depth].T
        letter = lists.letter(other, depth, lists.open)
        new_left = np.minimum(mid + 1, left + (letter != lists.letter(word, depth - 1, lists.open)))
        new_mid = np.minimum(np.minimum(mid + (letter != lists.letter(word, depth, lists.open)), right + 1), new_left + 1)
        new_right = np.minimum(right + (letter != lists.letter(word, depth + 1, lists.open)), new_mid + 1)
        further = ~at_end & (np.minimum(np.minimum(new_left, new_mid), new_right) <= 1)
        w = word[further]
        cells[base[w] + depth[further] + 1] = np.minimum(np.stack([new_left, new_mid, new_right], 1)[further], 2)

        gap = lists.open[word] - depth
        edits = np.select([gap == -1, gap == 0, gap == 1], [left, mid, right], 2)
        near = at_end & (edits == 1)
        found.append(np.stack([word[near], other[near]]))

        # Read on in the same word, or go to the next one that shares too little with this one.
        to = np.where(further, other, other + 1)
        skip = np.flatnonzero(~further & ~at_end)
        while len(skip := skip[lcp[to[skip]] > depth[skip]]):
            to[skip] = after[to[skip]]
        depth = np.where(further, depth + 1, lcp[to])
        going = depth >= 0
        word, other, depth = word[going], to[going], depth[going]
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    shared = lists.head[a] + lists.shared(a, b, lists.size - lists.head)
    ours = (np.maximum(lists.size[a], lists.size[b]) == lists.longest[a]) & (shared < lists.below[a])
    return a[ours], b[ours]


_FOUND = "word string, n_near long, form string, form_n long"


def _text(letters: pa.Array) -> pa.Array:
    return pa.array([x.decode("latin-1") for x in letters.to_pylist()], pa.string())


def _best_near(rows: pa.Table) -> pa.RecordBatch:
    """For each word with near words in its list: their number and the most frequent one."""
    lists = _Lists(rows)
    a, b = _near_in_lists(lists)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((b, -lists.n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    count = np.diff(np.append(first, len(a)))
    return pa.record_batch({
        "word": _text(lists.words.take(pa.array(a[first]))), "n_near": pa.array(count, pa.int64()),
        "form": _text(lists.words.take(pa.array(b[first]))), "form_n": pa.array(lists.n[b[first]], pa.int64())})


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``word, n_near, form, form_n``: how many words are one edit away, and the most frequent of them.

    ``words`` holds distinct words of letters up to U+00FF and their counts
    ``n``. Ties go to the word that is first in code-point order. Words
    without a near one are left out.
    """
    def scan(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size < _SCANNED_AT_ONCE:
                continue
            rows = pa.Table.from_batches(waiting)
            key = rows.column("list").combine_chunks()
            begins = np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)) + 1
            if len(begins):  # the last list may go on in the next batch
                yield _best_near(rows.slice(0, begins[-1]))
                rows = rows.slice(begins[-1])
            waiting, size = rows.to_batches(), rows.num_rows
        if size:
            yield _best_near(pa.Table.from_batches(waiting))

    lists = sorted_lists(words, list_words)
    found = lists.repartition("list").sortWithinPartitions("list", "letters").mapInArrow(scan, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that following ``form`` from word to word leads to."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(step, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = FORM_RATIO, list_words: int = LIST_WORDS) -> DataFrame:
    """The words of all texts with the usual form of each.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most
    frequent near word if it is at least ``ratio`` times as frequent, else
    null; ``root`` is where following the forms ends, the word itself without
    one. Null and empty texts have no words; every row counts, also a repeated
    one; other columns are ignored.
    """
    words = staged(word_counts(docs, min_letters, min_count), "word-counts")
    near = words.join(near_words(words, list_words), "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    out = staged(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")),
                 "word-forms")
    return out.join(_roots(out.where("form IS NOT NULL")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
