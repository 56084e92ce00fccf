"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from dockline.llm import spelling_variants
from tests.llm.texts import SCHEMA, odd_rows, table


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= ratio * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("list_words", [20_000, 4])
def test_all_pairs(spark, list_words):
    """Also when nearly every list is too long and has to be divided."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.choice([6, 7, 7, 8, 9]))) for _ in range(400)} | {"a" * k for k in range(6, 14)}
    words |= {"b" * 400 + "a" * k for k in range(3)}
    counts = {w: rng.choice([5, 5, 6, 9, 30, 160, 900]) for w in words}
    texts = [" ".join(w if rng.random() < .8 else w.upper().replace("É", "é") for w, n in counts.items() for _ in range(n) if w > "b"),
             "\n7,".join(w for w, n in counts.items() for _ in range(n) if w <= "b")]
    rows = spelling_variants.group_variants(table(spark, texts), list_words=list_words).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße naïve-ÉCOLE_école × æther÷x " * 2, "日本naïve9 naïveя", None]
    rows = spelling_variants.word_counts(table(spark, texts), min_letters=2, min_count=1).collect()
    assert {r.word: r.n for r in rows} == Counter({"straße": 2, "naïve": 4, "École": 2, "école": 2, "æther÷x": 2})


def test_odd_rows(spark):
    rows = {r.word: r for r in spelling_variants.group_variants(odd_rows(spark)).collect()}
    assert all(r.root == r.word or r.form for r in rows.values())
    assert spelling_variants.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
