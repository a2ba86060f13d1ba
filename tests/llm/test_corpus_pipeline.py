"""End-to-end tests for the corpus pipeline, using sample documents and injected synthetic cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text
from tillworks.sources.scratch import materialize

INJECTED_DOCS = {
    101: random_text(101, 200),
    102: random_text(102, 50) + " you stupid idiot, worthless trash",
    103: random_text(101, 200).replace(" ", "", 3),
    104: random_text(101, 198) + " other ending",
    105: random_text(105, 50) + " password = made-up-value",
}


def test_each_stage_processes_previous_stage_output(spark, sample_folder):
    docs = corpus(spark, [*EDGE_CASE_ROWS, *INJECTED_DOCS.items()]).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    ids_by_stage = {}
    for name, stage in filter_stages:
        output_df = materialize(stage(spark, docs, sample_folder))
        assert output_df.dtypes == docs.dtypes
        docs, ids_by_stage[name] = output_df, {
            row.doc_id for row in output_df.select("doc_id").collect()
        }

    assert ids_by_stage["toxicity"] == {doc_id for doc_id, _ in EDGE_CASE_ROWS} | {
        101,
        103,
        104,
        105,
    }
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == {1, 2, 103}
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == {5, 104}
    assert ids_by_stage["secret_scan"] == ids_by_stage["near_dedup"]
    redacted_row = docs.filter("doc_id = 105").first()
    assert (redacted_row.text, redacted_row.n_chars) == (
        random_text(105, 50) + " [REDACTED]",
        360,
    )
    pieces_df = pack(spark, docs, sample_folder)
    assert {row.doc_id for row in pieces_df.select("doc_id").collect()} == ids_by_stage[
        "secret_scan"
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, snapshots, stage):
    assert stage(spark, corpus(spark, []), str(snapshots / "sf0.001")).collect() == []


def test_full_pipeline_packs_most_sample_documents(spark, snapshots):
    pieces_df = corpus_pipeline.run(spark, str(snapshots / "sf0.001"))
    doc_totals = (
        pieces_df.groupBy("doc_id", "doc_tokens").agg(F.sum("length")).collect()
    )
    assert 150 < len(doc_totals) < 200
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in doc_totals
    )
