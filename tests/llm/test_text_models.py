"""Scores, languages, quality, licences, personal data, benchmark items and tokens."""

import base64
import itertools
import os
import random

import numpy as np
import tiktoken

from dockline.llm import (
    byte_bpe,
    contextual_pii,
    divergence_rules,
    language_filters,
    license_scan,
    masked_scoring,
    string_tiling,
)
from tests.llm.texts import sentence, table


def test_tokens_equal_the_reference_encoder():
    with open(byte_bpe.default_rank_file(), "rb") as file:
        lines = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(lines)
    for text in ["", "  a  b\n\n c", "ÿþ é日本語 🎉 <|endoftext|>", "<unk>\x00", "don't I'M", "a" * 5000, "▁a ▁", sentence(random.Random(1), 900)]:
        ids = bpe.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert bpe.decode(ids).decode() == text


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language_filters.document_languages(spark, os.path.join(data_root, "sf0.01")).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 100


def test_profiles_have_no_fixed_size(spark):
    """More typical sequences than the smallest filter has room for; all of them are found again."""
    n = 60_000
    seq = np.arange(2 * n) + (1 << 45)
    counts = spark.createDataFrame([("ab"[i >= n], int(s), 1) for i, s in enumerate(seq)], "lang string, seq long, n long")
    languages = language_filters.build_filter(language_filters.profiles(counts))
    masks = np.bitwise_and.reduce(languages.cells[language_filters.cells_of(seq, len(languages.cells))], axis=0)[:, 0]
    assert len(languages.cells) == 1 << 19
    assert (masks[:n] & 1).all() and (masks[n:] & 2).all()
    assert (masks == 3).mean() < 0.05


def test_scores_prefer_likely_text(spark):
    rng = random.Random(6)
    line = "the cat sat on the mat and the dog lay by the door".split()
    texts = [" ".join(line * 30) for _ in range(1500)]
    texts += [" ".join(rng.sample(line * 30, len(line) * 30)) for _ in range(3)]
    scores = {r.doc_id: r.mean_log_likelihood for r in masked_scoring.score_documents(table(spark, texts)).collect()}
    assert min(scores[i] for i in range(1500)) > max(scores[i] for i in range(1500, 1503)) + 0.5


def test_scores_tell_known_words_from_noise(spark):
    """Both words of a pair are too rare for a token of their own; only one is known to the corpus."""
    rng = random.Random(9)
    frequent, known = [f"often{i}" for i in range(800)], [f"seldom{i}" for i in range(300)]
    texts = [" ".join(rng.choices(frequent, k=80) + rng.choices(known, k=10)) for _ in range(1000)]
    lines = [rng.choices(frequent, k=40) for _ in range(20)]
    texts += [" ".join(w for pair in zip(line, rng.choices(known, k=40), strict=True) for w in pair) for line in lines]
    # Made-up noise words.
    texts += [" ".join(w for i, a in enumerate(line) for w in (a, f"xq{n}z{i}")) for n, line in enumerate(lines)]
    scores = {r.doc_id: r.mean_log_likelihood for r in masked_scoring.score_documents(table(spark, texts)).collect()}
    assert min(scores[i] for i in range(1000, 1020)) > max(scores[i] for i in range(1020, 1040)) + 1


def test_shares_of_a_bucket_sum_to_one(spark):
    counts = spark.createDataFrame([(i - 500, 1 + i % 7) for i in range(1000)], "word long, n long")
    vocabulary = np.array([3, 4], np.uint64)
    shares = masked_scoring.bucket_shares(counts, vocabulary).toPandas()
    assert len(shares) == 998
    assert np.allclose(np.exp(shares.log_share).groupby(shares.word % masked_scoring.BUCKETS).sum(), 1)


def test_softmax_of_network_sums_to_one():
    w = masked_scoring.initial_weights(np.full(masked_scoring.VOCABULARY, 1 / masked_scoring.VOCABULARY))
    ids = np.arange(masked_scoring.VOCABULARY, dtype=np.int16)
    context = np.full((4, len(ids)), 3, np.int16)
    assert abs(np.exp(masked_scoring.log_probabilities(w, ids, context)).sum() - 1) < 1e-3


def test_quality_counts(spark):
    repeated = "one two three four five six seven eight nine"
    texts = [f"{repeated}\n{repeated}\n\n$ # end", sentence(random.Random(3), 150), "%%% " * 150]
    texts += [sentence(random.Random(i), 150) for i in range(20)]
    rows = {r.doc_id: r for r in divergence_rules.judge(table(spark, texts).selectExpr("*", "'en' AS lang")).collect()}
    assert (rows[0].n_words, rows[0].n_symbols, rows[0].n_dup_lines, rows[0].n_repeat_words) == (21, 2, 1, 18)
    assert [rows[i].kept for i in range(3)] == [False, True, False]


def test_licence_notices(spark):
    filler = sentence(random.Random(8), 300)
    texts = [f"{filler} {t} {filler}" for forms in license_scan.TEMPLATES.values() for t in forms]
    names = [name for name, forms in license_scan.TEMPLATES.items() for _ in forms]
    found = license_scan.find_notices(table(spark, [*texts, filler, "a license is not a notice"])).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(names))


def test_licence_versions(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation"
    notices = {
        "Licensed under the GNU General Public License v3.0.": "GPL-3.0",
        "Licensed under the GPL: GNU General Public License, version 2": "GPL-2.0",
        gnu.format("General") + "; either version 2 of the License, or any later version.": "GPL-2.0",
        gnu.format("Lesser General") + "; either version 2.1 of the License": "LGPL-2.1",
        gnu.format("Affero General") + ", either version 3 of the License": "AGPL-3.0",
        gnu.format("General") + ".": "GPL",
        "This text is licensed under CC BY 3.0.": "CC-BY-3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "SPDX-License-Identifier: ISC": "ISC",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    }
    filler = sentence(random.Random(8), 50)
    found = license_scan.find_notices(table(spark, [f"{filler} {t} {filler}" for t in notices])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(notices.values()))
    both = "GNU Lesser General Public License version 2.1 or the GNU General Public License version 3"
    assert {r.license for r in license_scan.find_notices(table(spark, [both])).collect()} == {"LGPL-2.1", "GPL-3.0"}


def test_reordered_benchmark_item(spark):
    item = "Alpha beta gamma delta epsilon, zeta eta theta iota kappa lambda mu."
    moved = "noise zeta eta theta iota kappa lambda mu noise noise alpha beta gamma delta epsilon"
    docs = table(spark, [moved, "alpha beta gamma delta and no more", item.upper(), "nothing"])
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = string_tiling.contaminated_pairs(docs, benchmark).collect()
    assert {(r.doc_id, r.n_tiled) for r in found} == {(0, 12), (2, 12)}


def tiled_by_brute_force(item, text):
    """The number of the item's tokens under tiles, comparing all places in each round."""
    item, text, n = list(item), list(text), 0
    while True:
        best = (3, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k]:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        k, i, j = best
        if k == 3:
            return n
        item[i:i + k], text[j:j + k], n = [object() for _ in range(k)], [object() for _ in range(k)], n + k


def test_benchmark_items_equal_brute_force(spark):
    """All items and many documents share a phrase, which alone makes no match."""
    rng = random.Random(12)
    common = "which of the following is true".split()
    items = [common + [f"i{n}w{k}" for k in range(rng.randrange(6, 30))] for n in range(12)]
    texts = []
    for n in range(60):
        item = items[n % 12]
        parts = [item[a:a + 6] for a in range(0, len(item), 6)]
        rng.shuffle(parts)
        kept = parts[:rng.randrange(len(parts) + 1)]
        texts.append([*common, "noise", *(w for p in kept for w in [*p, f"x{n}"]), *common])
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    found = string_tiling.contaminated_pairs(table(spark, [" ".join(t) for t in texts]), benchmark).collect()
    tiled = {(d, i): tiled_by_brute_force(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.n_tiled for r in found} == {
        (d, i): n for (d, i), n in tiled.items() if n / len(items[i]) >= 0.6}
    assert len(found) > 10


def test_short_row_of_a_repeated_item(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five"), (1, sentence(random.Random(4), 80))], "item_id long, text string")
    found = string_tiling.contaminated_pairs(table(spark, ["so one two three four five it is"]), benchmark).collect()
    assert [(r.item_id, r.n_tokens, r.n_tiled) for r in found] == [(1, 5, 5)]


def test_context_reveals_unseen_identifiers(spark):
    # Invented contact data.
    known = [f"please write: user{i}@mail.example and member-id: 10.0.{i}.7 today" for i in range(12)]
    docs = table(spark, [*known, "the member-id: ZX-90817-Q was lost", "about 123456 people"])
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in contextual_pii.find_personal_data(docs).collect()}
    assert spans[12] == [("id", 15, 25)]
    assert spans[13] == []
    assert [k for k, _, _ in spans[0]] == ["email", "ip"]


def test_contexts_are_told_apart_by_whole_words(spark):
    # Invented contact data. The second pair of words has the same 32-bit checksum.
    long = "k" * 100
    for known, other in [("a" + long, "b" + long), ("plumless", "buckeroo")]:
        texts = [f"{known} 10.0.{i}.7 today" for i in range(8)] + [f"{known} ZX-90817-Q", f"{other} ZX-90818-Q"]
        spans = {r.doc_id: [s.kind for s in r.spans] for r in contextual_pii.find_personal_data(table(spark, texts)).collect()}
        assert (spans[8], spans[9]) == (["id"], [])


def test_long_list_without_spaces(spark):
    # Invented addresses.
    text = ",".join(f"u{i}@mail.example" for i in range(100_000))
    assert len(contextual_pii.find_personal_data(table(spark, [text])).first().spans) == 100_000


def test_rare_context_among_many_frequent_ones(spark):
    """A reliable context counts, however many others have more instances."""
    # Invented contact data.
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijk", repeat=4), 10_100)]
    texts = [" ".join(f"{w} {100_000 + i}" for w in words) for i in range(8)]
    texts += [f"member-id: 10.0.{i}.7 today" for i in range(5)] + ["the member-id: ZX-90817-Q was lost"]
    docs = table(spark, texts)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in contextual_pii.find_personal_data(docs).collect()}
    assert spans[13] == [("id", 15, 25)]
    assert spans[0] == []
    assert contextual_pii.redact(docs).where("doc_id = 13").first().text == "the member-id: [id] was lost"


def test_formats_and_redaction(spark):
    # Invented contact data; the card number only passes the checksum.
    text = "mail a.b@c.example.org or +1 (212) 555-0100, host 10.0.0.300 and 10.0.0.30, card 4111 1111 1111 1111."
    clean = contextual_pii.redact(table(spark, [text, None])).orderBy("doc_id").collect()
    assert clean[0].text == "mail [email] or [phone], host 10.0.0.300 and [ip], card [card]."
    assert clean[1].text is None
