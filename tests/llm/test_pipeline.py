"""The corpus pipeline from documents to tokens, on a small folder the test writes."""

import random

import corpus_pipeline
from tests.llm.texts import sentence


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(21)
    item = sentence(rng, 30)
    clean = [sentence(rng, 600) for _ in range(6)]
    texts = {
        1: clean[0], 2: clean[0],  # copies
        3: clean[1] + " today", 4: clean[1],  # near copies
        5: clean[2] + " " + item + " " + clean[3],  # holds a benchmark item
        6: "too short", 7: None, 8: "again and " * 80,
        9: clean[4] + " write to someone@mail.example today",  # an invented address
        10: clean[5],
    }
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 3, 9, 10}
    assert out[9].text == texts[9].replace("someone@mail.example", "[email]")
    assert all(out[i].text == texts[i] and len(out[i].ids) == 4 * out[i].n_tokens > 0 for i in (1, 3, 10))


def test_length_follows_the_redacted_text(spark):
    docs = spark.createDataFrame([(1, "mail a.b@c.example now", 22)], "doc_id long, text string, n_chars int")
    row = corpus_pipeline.personal_data(spark, docs, "").first()
    assert (row.text, row.n_chars) == ("mail [email] now", 16)
