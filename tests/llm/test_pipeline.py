"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from skyledger.llm.corpus import read_corpus
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_pipeline_applies_all_stages(spark, library_ids, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(200)}
    # The low-quality texts and the credential are synthetic test data.
    low_quality_texts = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(200, 240)
    }
    benchmark_text = generate_text("item", 30)
    secret_template = f"{generate_text(303, 80)} token = %s"
    texts = (
        clean_texts
        | low_quality_texts
        | {300: "too short", 301: clean_texts[5].replace(" ", "  ")}
    )
    texts |= {
        302: f"{generate_text(302, 80)} {benchmark_text}",
        303: secret_template % "9f8c2d71e04b6a35d1c7",
        304: None,
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, text, "en", "web") for doc_id, text in texts.items()],
        labels=[(doc_id, int(doc_id in clean_texts), 0) for doc_id in range(20, 230)],
        benchmark=[(0, benchmark_text)],
    )
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    expected = clean_texts | {303: secret_template % "<SECRET>"}
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_columns(spark, corpus, name, stage):
    docs_df = with_conflicting_columns(read_corpus(spark, corpus, "documents"))
    result_df = stage(spark, docs_df, corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[5:] for row in result_df.collect()} == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def test_packing_handles_edge_cases(spark, corpus, documents):
    docs_df = with_conflicting_columns(read_corpus(spark, corpus, "documents"))
    segments_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus)
    assert segments_df.filter("start = 0").count() == len(documents)


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
