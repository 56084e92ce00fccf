"""The merge-queue encoder equals the tokenizers library, and decoding gives the text back."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockline.llm import merge_queue_bpe
from tests.llm.texts import SCHEMA, odd_rows, sentence


@pytest.fixture(scope="module")
def pair():
    path = merge_queue_bpe.default_tokenizer_file()
    with open(path, encoding="utf-8") as file:
        return merge_queue_bpe.MergeQueueBpe(file.read()), Tokenizer.from_file(path)


def same(pair, text):
    own, library = pair
    ids = own.encode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_chosen_texts(pair):
    for text in ["", " ", "  a  b\n\n c ", "é日本語 🎉", "<|endoftext|>", "a <|endoftext|><|endoftext|>  b", "<|endoftext",
                 "don't I'M", "a" * 5000, "ab" * 3000, " " * 3000, "▁a\x00\x85 x", sentence(random.Random(1), 900)]:
        same(pair, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeinrst' \n<|>"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_any_text(pair, text):
    same(pair, text)


def test_forgetting_changes_nothing(pair, monkeypatch):
    monkeypatch.setattr(merge_queue_bpe, "REMEMBERED", 3)
    same(pair, sentence(random.Random(2), 300))


def test_documents(spark, pair):
    docs = odd_rows(spark, [(20, "the end<|endoftext|>")])
    rows = merge_queue_bpe.encode_documents(docs, merge_queue_bpe.default_tokenizer_file()).collect()
    texts = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == texts
    expected = [len(e.ids) for e in pair[1].encode_batch([t for _, t in texts], add_special_tokens=False)]
    assert sorted(r.n_tokens for r in rows) == sorted(expected)
    empty = spark.createDataFrame([], SCHEMA)
    assert merge_queue_bpe.encode_documents(empty, merge_queue_bpe.default_tokenizer_file()).count() == 0


def test_registered_columns(spark, tmp_path, pair):
    text = "Stations<|endoftext|> and bikes, déjà vu"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in merge_queue_bpe.document_tokens(spark, str(tmp_path)).collect()}
    ids = np.array(pair[1].encode(text, add_special_tokens=False).ids, "<u4")
    assert rows[1].n_tokens == len(ids)
    assert rows[1].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert rows[2].n_tokens == 0 and rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
