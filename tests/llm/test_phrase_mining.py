"""Mined phrases against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from dockline.llm import phrase_mining
from tests.llm.texts import SCHEMA, odd_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, top):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= c[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def texts():
    rng = random.Random(12)
    phrase = ["new york city", "état de l'art", "in the middle of nowhere", "Tower Bridge", "a a a"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]
    out = []
    for i in range(120):
        parts = [rng.choice(phrase) if rng.random() < .4 else rng.choice("the of bike Dock ü x rain".split(" ")) for _ in range(rng.randrange(120))]
        out.append(("".join(p + rng.choice(gaps) for p in parts), [None, "en", "fr"][i % 3]))
    out += out[:20] * 3  # copies
    return [*out, ("a " * 3000, "en"), (None, "en"), ("", None), (" . , ", "de")]


@pytest.mark.parametrize("piece_bytes", [phrase_mining.PIECE_BYTES, 4000])
def test_all_phrases(spark, piece_bytes):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = phrase_mining.collocations(docs, min_count=7, top=40, piece_bytes=piece_bytes).collect()
    assert sorted(map(tuple, found)) == expected(rows, 7, 40)


def test_odd_rows(spark):
    docs = odd_rows(spark)
    found = phrase_mining.collocations(docs).collect()
    assert sorted(map(tuple, found)) == expected([(r.text, r.lang) for r in docs.collect()], 100, 2000)
    assert phrase_mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
