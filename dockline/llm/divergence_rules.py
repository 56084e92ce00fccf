"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a document: its characters by class, and its words by
the most common words of a language (all other words share one cell). Word lists
and references come from the corpus, from all documents of each language that
labels at least one in a hundred. A document is rejected when the Jensen-Shannon
distance to the nearest reference is too large in either histogram. Short
documents, whose histograms are mostly chance, are not judged by distance, nor
are those labelled with a language that has no reference. Plain rules on length
and repetition come first.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.text_blocks import staged
from dockline.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Below these sizes a histogram is too noisy to judge.
MIN_WORDS_FOR_COMMON = 100
MIN_CHARS_FOR_CLASSES = 200
MAX_CLASS_DISTANCE = 0.27
MAX_COMMON_DISTANCE = 0.27

# A language has references if it labels this share of the documents. Its common
# words make up this share of its words each; at most so many are listed.
MIN_LANGUAGE_SHARE = 0.01
MIN_WORD_SHARE = 0.004
LISTED_WORDS = 12
# Character classes counted one by one; what remains of the words is the last class.
CHARACTER_CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "beyond_ascii": r"[^\x00-\x7F]",
                     "punctuation": r"[!-/:-@\[-`{-~]"}
_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _windows(codes: Column) -> Column:
    """A hash of each run of 8 codes, from those of its halves."""
    def joined(codes: Column, half: int) -> Column:
        return _let(codes, lambda c: F.transform(c, lambda x, i: F.xxhash64(x, F.get(c, i + half))))

    codes = joined(joined(joined(codes, 1), 2), 4)
    return _let(codes, lambda c: F.slice(c, F.lit(1), F.greatest(F.lit(0), F.size(c) - (REPEAT_WINDOW - 1))))


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs at least twice."""
    def covered(ranked: Column) -> Column:
        at = F.sort_array(F.filter(
            F.transform(ranked, lambda x, j: F.when(
                x.h.eqNullSafe(F.get(ranked, j - 1).h) | x.h.eqNullSafe(F.get(ranked, j + 1).h), x.i)),
            lambda i: i.isNotNull()))
        return F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
            lambda acc, i: F.struct((acc.n + F.least(F.lit(REPEAT_WINDOW), i - acc.last)).alias("n"), i.alias("last")),
            lambda acc: acc.n)

    def count(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ranked, covered))

    return _let(windows, count)


def _counts(words: Column) -> Column:
    """A map from each distinct word to how often it occurs."""
    def count(ranked: Column) -> Column:
        first = F.filter(F.transform(ranked, lambda w, i: F.when(~w.eqNullSafe(F.get(ranked, i - 1)), F.struct(w.alias("w"), i.alias("i")))),
                         lambda x: x.isNotNull())
        return _let(first, lambda f: F.map_from_entries(F.transform(
            f, lambda x, j: F.struct(x.w, (F.coalesce(F.get(f, j + 1).i, F.size(ranked)) - x.i).cast("long")))))

    return _let(F.sort_array(words), count)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most frequent words of each language that labels enough documents."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(_words(F.col("text"))).alias("word"))
    counts = staged(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    every = F.sum("docs").over(Window.partitionBy())  # one row a language
    sizes = sizes.withColumn("every", every).where((F.col("docs") >= MIN_LANGUAGE_SHARE * F.col("every")) & F.col("lang").isNotNull())
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).join(sizes, "lang")
    # At most a hundred languages hold that share, so their totals go to every task.
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_WORD_SHARE * F.col("total"))  # 250 a language at most
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "word"))
    rows = frequent.withColumn("rank", rank).where(F.col("rank") <= LISTED_WORDS).orderBy("lang", "rank").collect()
    lists = {r.lang: [] for r in rows}
    for r in rows:
        lists[r.lang].append(r.word)
    return lists


def measure(docs: DataFrame, listed: list[str]) -> DataFrame:
    """Counts and histograms of every whole text; a null text has no words.

    ``common`` maps the ``listed`` words in a text to their counts.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    return out.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(_windows(hashes)).cast("long").alias("n_repeat_words"),
        *(F.regexp_count("text", F.lit(p)).cast("long").alias(f"class_{c}") for c, p in CHARACTER_CLASSES.items()),
        _counts(F.filter("words", lambda w: w.isin(listed))).alias("common"))


def _class_cells() -> list[Column]:
    named = [F.col(f"class_{c}") for c in CHARACTER_CLASSES]
    return [*named, F.greatest(F.lit(0), F.col("word_chars") - sum(named[1:], named[0]))]


def _common_cells(words: list[str]) -> list[Column]:
    named = [F.coalesce(F.try_element_at("common", F.lit(w)), F.lit(0)) for w in words]
    return [*named, F.col("n_words") - sum(named[1:], named[0])]


def language_references(measured: DataFrame, lists: dict[str, list[str]]) -> dict[str, tuple[list[float], list[float]]]:
    """The shares of each cell over all documents of each language that has a word list."""
    sums = []
    for lang, words in lists.items():
        own = F.when(F.col("lang") == lang, F.lit(1)).otherwise(0)
        sums += [F.coalesce(F.sum(own * c), F.lit(0)) for c in [*_class_cells(), *_common_cells(words)]]
    if not sums:
        return {}
    row = iter(measured.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first())
    out = {}
    for lang, words in lists.items():
        classes = [next(row) for _ in range(len(CHARACTER_CLASSES) + 1)]
        common = [next(row) for _ in range(len(words) + 1)]
        if sum(classes) and sum(common):
            out[lang] = ([x / sum(classes) for x in classes], [x / sum(common) for x in common])
    return out


def jensen_shannon(cells: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of counts in ``cells`` to reference shares; null without counts."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda acc, n: acc + n)
        parts = F.zip_with(counts, F.array(*map(F.lit, reference)),
                           lambda n, q: part(n / total, q) + part(q, n / total))
        return F.when(total > 0, F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x) / 2)))

    return F.transform(F.array(F.array(*(c.cast("double") for c in cells))), distance)[0]


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, common_distance``. A
    null or empty text has no words and fails. ``lang`` tells which documents
    make up a reference; a table without that column has no references. A
    document with a null ``lang`` is compared with all references. Without any
    to compare with, the distances are null and reject nothing. Repeated rows
    give repeated results; other columns are ignored.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    lists = common_words(docs)
    measured = staged(measure(docs, sorted({w for words in lists.values() for w in words})), "text-measures")
    references = language_references(measured, lists)
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(references))

    def nearest(distances: list[Column]) -> Column:
        return F.when(comparable, F.array_min(F.array(*distances))) if distances else F.lit(None).cast("double")

    out = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        nearest([jensen_shannon(_class_cells(), r[0]) for r in references.values()]).alias("class_distance"),
        nearest([jensen_shannon(_common_cells(lists[k]), r[1]) for k, r in references.items()]).alias("common_distance"))
    strange = ((F.col("word_chars") >= MIN_CHARS_FOR_CLASSES) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) \
        | ((F.col("n_words") >= MIN_WORDS_FOR_COMMON) & (F.col("common_distance") > MAX_COMMON_DISTANCE))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"),
                      "class_distance", "common_distance")


def reject_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents the rules reject; all columns stay.

    Of rows that repeat an id, all go if one is rejected. Rows without an id stay.
    """
    rejected = judge(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table."""
    return judge(read_table(spark, folder, "documents"))
