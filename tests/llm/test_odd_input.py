"""Every operator gives one defined result for odd rows and for an empty table."""

import pytest

from dockline.llm import (
    byte_bpe,
    contextual_pii,
    divergence_rules,
    hyperminhash,
    language_filters,
    license_scan,
    masked_scoring,
    string_tiling,
    suffix_index,
    window_dedup,
)
from tests.llm.texts import SCHEMA, odd_rows

PER_ROW = {
    "masked scoring": masked_scoring.score_documents,
    "repeated strings": suffix_index.remove_repeated_strings,
    "personal data": contextual_pii.find_personal_data,
    "repeated windows": window_dedup.remove_repeated_windows,
    "tokens": lambda d: byte_bpe.encode_documents(d, byte_bpe.default_rank_file()),
    "quality": divergence_rules.judge,
    "languages": lambda d: language_filters.identify(d, language_filters.learn(d)),
    "near duplicates": hyperminhash.near_duplicate_groups,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(spark, name):
    docs = odd_rows(spark)
    ids = sorted(r.doc_id or 0 for r in docs.select("doc_id").collect())
    assert sorted(r.doc_id or 0 for r in PER_ROW[name](docs).select("doc_id").collect()) == ids
    assert PER_ROW[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_searches_find_nothing_in_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "one two three four five"), (3, "too short")], "item_id long, text string")
    for docs in (odd_rows(spark), spark.createDataFrame([], SCHEMA)):
        assert string_tiling.contaminated_pairs(docs, benchmark).count() == 0
        assert license_scan.find_notices(docs).count() == 0


@pytest.mark.parametrize("stage", [divergence_rules.reject_documents, hyperminhash.deduplicate, contextual_pii.redact,
                                   lambda d: string_tiling.decontaminate(d, d.selectExpr("doc_id AS item_id", "'' AS text"))])
def test_filters_keep_all_columns(spark, stage):
    docs = odd_rows(spark)
    out = stage(docs)
    assert out.columns == docs.columns
    assert out.where("doc_id IS NULL").count() == 2
