"""Test Stupid Backoff scores against an in-memory reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest

from tallystar.llm.backoff import BackoffConfig, score_documents
from tallystar.llm.queries import backoff_scores
from tallystar.llm.tables import read_table
from tallystar.sources.frames import local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def ngram_counts(texts: list[str | None], order: int) -> Counter:
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    tokenized_texts = map(words_of, texts)
    starts = ((words, i) for words in tokenized_texts for i in range(len(words)))
    return Counter(
        tuple(words[i : i + n])
        for words, i in starts
        for n in range(min(order, len(words) - i) + 1)
    )


def reference_score(
    text: str | None, corpus_counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    words = words_of(text)
    oov_count = 0
    backoffs = 0
    score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while ngram and corpus_counts[ngram] == excluded_counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        context_count = corpus_counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
        score += log10(
            (corpus_counts[ngram] - excluded_counts[ngram]) / context_count
            if ngram
            else 1 / (context_count + 1)
        )
        oov_count += not ngram
    score += backoffs * log10(0.4)
    return (
        len(words),
        oov_count,
        backoffs,
        score,
        10 ** (-score / len(words)) if words else None,
    )


def assert_leave_one_out_scores(
    rows: list, texts: list[str | None], order: int
) -> None:
    corpus_counts = ngram_counts(texts, order)
    for row, text in zip(sorted(rows), texts, strict=True):
        assert row[1:] == pytest.approx(
            reference_score(text, corpus_counts, ngram_counts([text], order), order)
        )


def test_sample_corpus_scores_match_reference(spark, small_dir):
    texts = [
        row.text for row in sorted(read_table(spark, small_dir, "documents").collect())
    ]
    assert_leave_one_out_scores(backoff_scores(spark, small_dir).collect(), texts, 3)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_with_multiple_blocks_and_shards(spark, order):
    rng = random.Random(1)
    texts = [
        *(" ".join(generate_words(rng, rng.randrange(600), 40)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        "SOLO",
        "solo",
    ]
    config = BackoffConfig(order, block_bytes=100_000, shard_words=20_000)
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, texts)), config
    )
    assert_leave_one_out_scores(scored_df.collect(), texts, order)


@pytest.mark.parametrize(("fan_out", "own_corpus"), [(3, True), (5, False)])
def test_scores_match_reference_with_multi_stage_shuffle(spark, fan_out, own_corpus):
    rng = random.Random(2)
    texts = [
        *(" ".join(generate_words(rng, rng.randrange(200), 200)) for _ in range(200)),
        None,
        "solo",
    ]
    corpus = texts if own_corpus else texts[:80]
    config = BackoffConfig(
        order=2, block_bytes=5_000, shard_words=1_000, fan_out=fan_out
    )
    scored_df = score_documents(
        documents(spark, texts),
        config,
        None if own_corpus else documents(spark, corpus),
    )
    corpus_counts = ngram_counts(corpus, 2)
    for row, text in zip(sorted(scored_df.collect()), texts, strict=True):
        assert row[1:] == pytest.approx(
            reference_score(
                text, corpus_counts, ngram_counts([text] * own_corpus, 2), 2
            )
        )


def test_scores_against_separate_corpus(spark):
    corpus = ["a b c", "a b d", "b"]
    texts = ["a b c", "c b d x", None]
    scored_df = score_documents(
        documents(spark, texts), corpus=documents(spark, corpus).select("text")
    )
    for row in scored_df.collect():
        assert row[1:] == pytest.approx(
            reference_score(texts[row.doc_id], ngram_counts(corpus, 3), Counter(), 3)
        )
    assert min(scored_df.collect()).log10_score == pytest.approx(
        log10(2 / 7 * 2 / 2 * 1 / 2)
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "only"), (None, "only")]])
def test_handles_empty_and_degenerate_input(spark, rows):
    scored_rows = score_documents(
        local_frame(spark, rows, "doc_id long, text string")
    ).collect()
    assert [(row.doc_id, row.log10_score) for row in scored_rows] == [(None, 0)] * len(
        rows
    )
