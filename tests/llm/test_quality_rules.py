"""Quality counts against a plain count, and verdicts in languages that only the corpus knows."""

import random
import re
from collections import Counter

from dockline.llm import divergence_rules
from tests.llm.texts import odd_rows, sentence


def counts(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_counts(spark, tmp_path):
    rng = random.Random(2)
    rows = [(r.doc_id, r.text, r.lang) for r in odd_rows(spark).collect()]
    for i in range(60):
        parts = [sentence(rng, rng.choice([3, 7, 8, 9, 15]), "a b ü # é|x $") for _ in range(5)]
        rows.append((100 + i, "".join(rng.choice(parts) + rng.choice([" ", "\n", "\t\r\n", " "]) for _ in range(rng.randrange(12))), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = divergence_rules.document_verdicts(spark, str(tmp_path)).collect()
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(str([r[c] for c in columns]) for r in found) == sorted(str([i, *counts(t)]) for i, t, _ in rows)
    assert not any(r.kept and r.base_failed for r in found)


def test_any_labelled_language(spark):
    """Clean texts stay and noise goes, whatever the language; a rare language is not judged by distance."""
    rng = random.Random(7)
    russian = "и в не на я что он с как это по но дом река свет камень зелёный"
    texts = [(sentence(rng, 200, words), lang) for lang, words in [("en", "the of and to in a is that it river stone"), ("ru", russian)]
             for _ in range(120)]
    texts += [(sentence(rng, 200, "人 山 水 火 木"), "zh"), (sentence(rng, 200, russian), None),
              (" ".join(f"%{rng.random()}=&$" for _ in range(200)), "ru"), (" ".join(f"%{rng.random()}=&$" for _ in range(200)), None)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in divergence_rules.judge(docs).where("kept").collect()}
    assert kept == set(range(242))
    assert divergence_rules.judge(docs.drop("lang")).where("NOT base_failed AND kept").count() == 244
