"""Personal data by format, and identifiers that only their context gives away.

E-mail addresses, IP addresses, card and phone numbers are found by format.
They are also the seeds of a bootstrap: the word before an entity is a lexical
pattern, and Spark scores the graph of patterns and instances for a few rounds.
A pattern is trusted as far as the places where its word occurs are followed by
trusted instances; an instance is trusted as far as one of its patterns is.
Identifier-like words after a pattern of high confidence are reported as
``id``. Patterns stay in Spark tables throughout, since their number grows with
the corpus.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.text_blocks import staged
from dockline.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "id"]
ROUNDS = 3
MIN_CONFIDENCE = 0.5
MIN_INSTANCES = 5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD_WITH_DIGIT = re.compile(r"[0-9][^\x20\x09-\x0D]*")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DIGIT = re.compile("[0-9]")
_SPACES = frozenset(" \t\n\v\f\r")


def _emails(text: str):
    """Leftmost matches, found from each @ so that long runs without one cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def format_spans(text: str) -> list[tuple[str, int, int]]:
    """Entities recognisable by format: kind, start and end in code points, by kind and start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _code(text: str) -> int:
    """A 64-bit code for a context or an instance, never 0."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


def _context_code(words: str) -> int:
    """Upper and lower case, and all digits, count alike."""
    return _code(_DIGIT.sub("0", words.lower()))


def _contexts(text: str, places: list[tuple[int, int]]) -> list[int]:
    """For each place a code for the words right before it, 0 if there are none.

    A context goes back to the nearest of up to three whole words with a
    letter. Inside a word it goes back to the word's start or to the place
    before it, so a long list without spaces is read once.
    """
    ends, codes = sorted(b for _, b in places), []
    for start, _ in places:
        i = bisect_right(ends, start)
        floor = ends[i - 1] if i else 0
        at = start
        while at > floor and text[at - 1] not in _SPACES:
            at -= 1
        found = at < start and any(map(str.isalpha, text[at:start]))
        words = int(at < start)
        follows_place = at == floor > 0 and text[at - 1] not in _SPACES
        while not found and not follows_place and words < 3 and at > 0:
            while at > 0 and text[at - 1] in _SPACES:
                at -= 1
            end = at
            while at > 0 and text[at - 1] not in _SPACES:
                at -= 1
            found = any(map(str.isalpha, text[at:end]))
            words += 1
        codes.append(_context_code(" ".join(_WORD.findall(text, at, start))) if found else 0)
    return codes


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Words that look like identifiers (six characters with four digits or more) outside ``spans``.

    Of ``name=value`` or ``name:value`` only the value counts.
    """
    taken = sorted((a, b) for _, a, b in spans)
    out, i, done = [], 0, 0
    for m in _WORD_WITH_DIGIT.finditer(text):
        start = m.start()
        while start > done and text[start - 1] not in _SPACES:
            start -= 1
        done = m.end()
        word = text[start:m.end()]
        start += max(word.rfind("=", 0, len(word) - 1), word.rfind(":", 0, len(word) - 1)) + 1
        value = text[start:m.end()]
        start += len(value) - len(value.lstrip("\"'([{<"))
        end = start + len(text[start:m.end()].rstrip("\"')]}>.,;!?"))
        if end - start < 6 or len(_digits(text[start:end])) < 4:
            continue
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if all(b <= start or a >= end for a, b in taken[i:i + 8]):
            out.append((start, end))
    return out


def _mentions(docs: DataFrame) -> DataFrame:
    """``pattern``, ``instance`` and whether the instance is known by its format, for every mention."""
    def find(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = format_spans(text or "")
                places = [(a, b) for _, a, b in spans] + _candidates(text or "", spans)
                for i, (context, (a, b)) in enumerate(zip(_contexts(text, places), places, strict=True)):
                    rows.append((context, _code(text[a:b]), i < len(spans)))
            pattern, instance, seed = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pattern, pa.int64()), pa.array(instance, pa.int64()), pa.array(seed, pa.bool_())],
                ["pattern", "instance", "seed"])

    return docs.select("text").mapInArrow(find, "pattern long, instance long, seed boolean")


def _occurrences(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the corpus as a context, whatever follows it."""
    def count(batches):
        codes: dict[str, int] = {}
        for batch in batches:
            seen: dict[int, int] = {}
            for text in batch.column("text").to_pylist():
                for word in _WORD.findall(text or ""):
                    code = codes.get(word)
                    if code is None:
                        if len(codes) > 200_000:
                            codes.clear()
                        code = codes[word] = _context_code(word)
                    seen[code] = seen.get(code, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())],
                                             ["pattern", "n"])

    return docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("occurs"))


def learn_patterns(docs: DataFrame) -> DataFrame:
    """The codes of all contexts that announce an identifier: ``pattern``."""
    edges = staged(_mentions(docs).where("pattern <> 0").groupBy("pattern", "instance").agg(
        F.count("*").alias("n"), F.max("seed").alias("seed")), "pattern-mentions")
    supported = edges.groupBy("pattern").agg(F.count("*").alias("instances"), F.sum("n").alias("mentions")) \
        .where(F.col("instances") >= MIN_INSTANCES)
    # A context of several words has no count of its own; its mentions stand for it.
    totals = staged(supported.join(_occurrences(docs), "pattern", "left").select(
        "pattern", F.greatest("mentions", F.coalesce("occurs", F.lit(0))).alias("total")), "pattern-counts")
    graph = staged(edges.join(totals.select("pattern"), "pattern"), "pattern-graph")
    trust = graph.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(ROUNDS):
        confidence = staged(
            graph.join(trust, "instance").groupBy("pattern").agg(F.sum(F.col("n") * F.col("trust")).alias("found"))
            .join(totals, "pattern").select("pattern", (F.col("found") / F.col("total")).alias("confidence")),
            "pattern-confidence")
        trust = graph.join(confidence, "pattern").groupBy("instance").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.max("confidence")).alias("trust"))
    return confidence.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")


def _row_key() -> Column:
    """Tells rows apart by id and text; rows that share both have the same identifiers."""
    return F.xxhash64("doc_id", "text")


def announced_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers after a learned context: ``row_key`` and ``ids``, an array of {start, end} by start."""
    def find(batches):
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                spans = format_spans(text)
                places = [(a, b) for _, a, b in spans] + _candidates(text, spans)
                rows += [(key, context, a, b) for context, (a, b) in zip(_contexts(text, places), places, strict=True)][len(spans):]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row_key", "pattern", "start", "end"])

    found = docs.where(F.col("text").rlike("[0-9]")).select(_row_key().alias("row_key"), "text") \
        .mapInArrow(find, "row_key long, pattern long, start long, end long")
    return found.join(learn_patterns(docs), "pattern").groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ids"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data: ``doc_id`` and ``spans``, an array of {kind, start, end}.

    Places count code points, the end is exclusive; spans are ordered as in
    KINDS, then by start. A null or empty text has none. Repeated rows give
    repeated results; other columns are ignored.
    """
    def find(batches):
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in format_spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id").cast(pa.int64()), pa.array(spans, _SPANS)], ["row_key", "doc_id", "spans"])

    by_format = docs.select(_row_key().alias("row_key"), "doc_id", "text").mapInArrow(
        find, "row_key long, doc_id long, spans array<struct<kind: string, start: long, end: long>>")
    ids = F.transform("ids", lambda s: F.struct(F.lit("id").alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return by_format.join(announced_identifiers(docs), "row_key", "left").select(
        "doc_id", F.when(F.col("ids").isNull(), F.col("spans")).otherwise(F.concat("spans", ids)).alias("spans"))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets; all columns and rows stay."""
    def clean(text: str | None, ids: list[dict[str, int]] | None) -> str | None:
        if text is None:
            return None
        spans = format_spans(text) + [("id", s["start"], s["end"]) for s in ids or []]
        out, done = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in spans):
            if start >= done:
                out += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def replace(batches):
        for batch in batches:
            row, ids = batch.column("row"), batch.column("ids").to_pylist()
            fields = dict(zip(row.type.names, row.flatten(), strict=True))
            texts = map(clean, fields["text"].to_pylist(), ids)
            fields["text"] = pa.array(texts, fields["text"].type)
            yield pa.RecordBatch.from_arrays(list(fields.values()), list(fields))

    # The columns travel in a struct, so that none can clash with those of the join.
    rows = docs.select(_row_key().alias("row_key"), F.struct(*docs.columns).alias("row"))
    return rows.join(announced_identifiers(docs), "row_key", "left").select("row", "ids").mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts by kind and the spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:-1]),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "id")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
