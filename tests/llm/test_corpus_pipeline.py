"""Tests for the four-stage corpus pipeline on synthetic, edge-case and empty tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reeltone.llm import jobs
from reeltone.llm.frames import stored
from tests.llm.support import decode_token_ids, prose, write_corpus

EDGE_CASE_ROW_COUNTS = {
    "quality": 130,
    "near_duplicates": 79,
    "pii": 158,
    "packing": 158,
}


def test_pipeline_applies_all_stages(spark, tmp_path, library_tokenizer):
    clean_texts = {n: prose(n, 200) for n in range(60)}
    # Synthetic low-quality text, duplicates and an email address.
    dirty_texts = {
        60: prose(60).replace(" ", "### "),
        61: "too short",
        62: clean_texts[3],
        63: clean_texts[4] + " edited",
        64: f"{prose(64)} ann@example.org {prose(65)}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    tokens_by_doc = defaultdict(list)
    for segment in sorted(
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows)).collect()
    ):
        tokens_by_doc[segment.doc_id] += decode_token_ids(segment)
    decoded_texts = {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded_texts == clean_texts | {64: f"{prose(64)} [EMAIL] {prose(65)}"}


@pytest.mark.parametrize(("name", "n_rows"), EDGE_CASE_ROW_COUNTS.items())
def test_stage_handles_edge_cases_duplicates_and_extra_columns(
    spark, odd_corpus, name, n_rows
):
    source_df = jobs.read_table(spark, odd_corpus, "documents")
    input_df = source_df.union(source_df).withColumns(
        {col: F.lit(col) for col in ("kept", "row_key", "spans", "start")}
    )
    result_df = stored(
        dict(corpus_pipeline.STAGES)[name](spark, input_df, odd_corpus), name
    )
    if name == "packing":
        assert result_df.filter("start = 0").count() == n_rows
    else:
        assert (result_df.dtypes, result_df.count()) == (input_df.dtypes, n_rows)
        assert (
            result_df.filter("n_chars IS NOT NULL").count()
            == result_df.filter("n_chars = length(text)").count()
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
