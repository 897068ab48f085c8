"""Test the corpus pipeline end to end and by stage. The inline documents and the secret are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tallystar.llm.tables import read_table
from tallystar.sources.frames import local_frame
from tallystar.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    clean_text = " ".join(f"n{i}" for i in range(200))
    texts = [
        clean_text,
        f"{clean_text} n200",
        "you stupid idiot, pathetic loser and clown",
        "my token=made-up-1",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = local_frame(spark, [*rows, rows[0], (None,) * 5], SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), medium_dir), name
        )
        assert name == "bpe" or docs_df.dtypes == local_frame(spark, [], SCHEMA).dtypes
        stage_outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["toxicity"] == Counter([0, 0, 1, *range(3, len(texts)), None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == Counter([0, *range(3, len(texts)), None])
    )
    assert set(stage_outputs["secrets"]) - set(stage_outputs["near_duplicates"]) == {
        (3, "my [SECRET]", None, None, 11)
    }
    assert set(id_counts["mixing"]) == {0, 3, 7, 8, 9, 10} and set(
        id_counts["mixing"].values()
    ) <= {1, 2}
    assert id_counts["bpe"] == id_counts["mixing"] and all(
        row.round_trip and row.n_tokens for row in stage_outputs["bpe"]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, small_dir, stage):
    assert stage(spark, local_frame(spark, [], SCHEMA), small_dir).collect() == []


def test_pipeline_tokenizes_sample_corpus(spark, small_dir):
    tokens_df = corpus_pipeline.run(spark, small_dir)
    retained_df = read_table(spark, small_dir, "documents").join(
        tokens_df, "doc_id", "left_semi"
    )
    assert (
        0
        < retained_df.count()
        == retained_df.select("text").distinct().count()
        < tokens_df.count()
    )
    assert tokens_df.filter("NOT round_trip").isEmpty()
