"""Small tables of invented texts for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string, key long"


def sentence(rng, n, words="the of and to in a is that for it with was stone river light small house green"):
    return " ".join(rng.choice(words.split()) + str(rng.randrange(40)) * (rng.random() < 0.6) for _ in range(n))


def odd_rows(spark, rows=()):
    """Nulls, empty, blank, very long and repeated texts, repeated and null ids, and columns with clashing names."""
    rng = random.Random(4)
    long_text = sentence(rng, 30_000)
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, long_text), (6, long_text), (7, "é" * 900), (8, "a" * 3000),
             (None, "some text without an id"), (None, None), (9, sentence(rng, 60)), (9, sentence(rng, 60)), *rows]
    texts += texts[-2:-1]
    return spark.createDataFrame([(i, t, "en" if n % 3 else None, "s", "clash", None, 7) for n, (i, t) in enumerate(texts)], SCHEMA)


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
