"""Test the toxicity and quality classifiers on held-out documents. Toxic and low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystar.llm.fitting import Risk, minimise_newton
from tallystar.llm.quality import fit_quality, score_quality, text_features
from tallystar.llm.queries import quality_scores, toxicity_grades
from tallystar.llm.tables import read_table
from tallystar.llm.toxicity import TrainingConfig, fit_severity, grade_toxicity
from tallystar.sources.frames import local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def generate_toxic_text(rng: random.Random, grade: int) -> str:
    insults = [
        rng.choice(["Grumbix", "zorblat"]) + rng.choice(["", "es,", "ing!"])
        for _ in range(4 * grade)
    ]
    return " ".join(rng.sample(generate_words(rng, 100 - len(insults)) + insults, 100))


def make_grades_df(spark, grades):
    return local_frame(spark, grades, "doc_id long, grade int")


def test_predicts_toxicity_grades_for_held_out_texts(spark):
    rng = random.Random(1)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*(generate_toxic_text(rng, i % 4) for i in range(600)), *EDGE_CASE_TEXTS],
        )
    )
    labels = [
        *((i, i % 4) for i in range(400)),
        (0, None),
        (1, 0),
        (None, 3),
        (9999, 3),
        (4, -1),
    ]
    model = fit_severity(
        docs_df, make_grades_df(spark, labels), TrainingConfig(max_examples=300)
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    graded_rows = sorted(grade_toxicity(docs_df, model).collect())
    assert np.mean([row.grade == row.doc_id % 4 for row in graded_rows[400:600]]) > 0.95
    assert (
        np.mean(
            [
                abs(row.expected_severity - row.doc_id % 4)
                for row in graded_rows[400:600]
            ]
        )
        < 0.15
    )
    assert [row.toxic for row in graded_rows[400:]] == [
        i % 4 > 0 for i in range(200)
    ] + [False] * len(EDGE_CASE_TEXTS)


def test_learns_severity_from_binary_labels_despite_near_duplicates(spark):
    rng = random.Random(2)
    boilerplate = " ".join(f"harmless{i}" for i in range(1500))
    texts = [
        *(generate_toxic_text(rng, i % 4) for i in range(300)),
        *(f"{boilerplate} zorblat {i}" for i in range(300)),
    ]
    labels_df = make_grades_df(
        spark, [(i, int(i % 4 > 0 or i >= 300)) for i in range(600)]
    )
    model = fit_severity(documents(spark, texts), labels_df)
    held_out_df = documents(
        spark, [*(generate_toxic_text(rng, grade) for grade in range(4)), boilerplate]
    )
    severities = [
        row.expected_severity
        for row in sorted(grade_toxicity(held_out_df, model).collect())
    ]
    assert severities == pytest.approx([0, 1, 2, 3, 0], abs=0.6)


def test_detects_rare_terms_in_large_toxic_vocabulary(spark):
    rng = random.Random(5)
    # Random strings act as synthetic insults. Each yields six features, including its stems.
    insults = ["".join(rng.choices("bcdfghjkmpqvwxyz", k=9)) for _ in range(220)]

    def make_text(terms: list[str], count: int) -> str:
        return " ".join(
            rng.sample(generate_words(rng, 100 - count) + rng.sample(terms, count), 100)
        )

    common_terms = insults[:210]
    rare_terms = insults[210:]
    texts = [
        make_text(*args)
        for args in [(common_terms, 40)] * 300
        + [(rare_terms, 6)] * 30
        + [([], 0)] * 600
    ]
    model = fit_severity(
        documents(spark, texts),
        make_grades_df(spark, [(i, int(i < 330)) for i in range(930)]),
    )
    held_out_df = documents(
        spark,
        [
            make_text(*args)
            for args in [(rare_terms, 6), (common_terms, 40), ([], 0)] * 10
        ],
    )
    assert [
        row.toxic for row in sorted(grade_toxicity(held_out_df, model).collect())
    ] == [True, True, False] * 10
    assert set(insults) <= set(model.cues)


def test_detects_cooccurring_term_in_isolation(spark):
    rng = random.Random(6)

    def make_text(terms: list[str]) -> str:
        return " ".join(
            rng.sample(generate_words(rng, 100 - 4 * len(terms)) + 4 * terms, 100)
        )

    # Both insults are synthetic. The first is enough to separate toxic from clean training examples.
    texts = [
        make_text(terms)
        for terms in [["grumbix"]] * 60 + [["grumbix", "zorblat"]] * 20 + [[]] * 160
    ]
    model = fit_severity(
        documents(spark, texts),
        make_grades_df(spark, [(i, int(i < 80)) for i in range(240)]),
    )
    held_out_df = documents(
        spark, [make_text(terms) for terms in [["zorblat"], ["grumbix"], []]]
    )
    assert [
        row.toxic for row in sorted(grade_toxicity(held_out_df, model).collect())
    ] == [True, True, False]


def test_sample_corpus_toxicity_recall_and_false_positive_rate(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    graded_df = toxicity_grades(spark, medium_dir)
    rejection_rates = dict(
        graded_df.join(labels_df, "doc_id")
        .groupBy("label")
        .agg(F.expr("avg(int(toxic))"))
        .collect()
    )
    assert rejection_rates[1] > 0.7 and rejection_rates[0] < 0.02
    assert graded_df.count() == read_table(spark, medium_dir, "documents").count()


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_defaults_to_non_toxic_and_neutral_quality_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    labels_df = make_grades_df(spark, [])
    assert [
        row.toxic
        for row in grade_toxicity(docs_df, fit_severity(docs_df, labels_df)).collect()
    ] == [False] * len(texts)
    assert [
        row.score
        for row in score_quality(docs_df, fit_quality(docs_df, labels_df)).collect()
    ] == [0.5] * len(texts)


@pytest.mark.parametrize("good_in_ten", [3, 8])
def test_learns_class_prior_and_quality_from_positive_labels_only(spark, good_in_ten):
    rng = random.Random(3)
    corruptions = [
        " | ".join,
        lambda words: " ".join(words).upper(),
        lambda words: " ".join(sorted(words[:5] * 20)),
    ]
    is_good = [i % 10 < good_in_ten for i in range(1500)]
    texts = [
        (" ".join if good else rng.choice(corruptions))(
            generate_words(rng, rng.randint(50, 99))
        )
        for good in is_good
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    positives = [(i, None) for i in range(1000) if is_good[i]]
    model = fit_quality(
        docs_df,
        make_grades_df(spark, [*positives, *positives, (None, None)]),
        max_examples=1200,
    )
    scores = np.array(
        [row.score for row in sorted(score_quality(docs_df, model).collect())]
    )
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.06)
    assert np.mean((scores[1000:1500] >= 0.7) == is_good[1000:]) > 0.97
    assert ((scores >= 0) & (scores <= 1)).all()


def test_quality_fit_uses_all_unlabelled_texts(spark):
    rng = random.Random(4)
    texts = [
        (
            " ".join(generate_words(rng, 30))
            if i % 3
            else " | ".join(generate_words(rng, 15))
        )
        for i in range(2500)
    ]
    texts.append("#$% 0123456789 " * 20)
    docs_df = documents(spark, texts)
    positives_df = make_grades_df(spark, [(i, None) for i in range(150) if i % 3])
    model = fit_quality(docs_df, positives_df, max_examples=100)
    features = text_features(pa.array(texts))
    assert (model.centre == np.median(features, axis=0)).all()
    assert model.scale[:13] == pytest.approx(
        features.std(axis=0, dtype=float)[:13] + 0.01, abs=1e-6
    )
    uncapped_model = fit_quality(
        docs_df.repartition(5), positives_df, max_examples=len(texts)
    )
    assert (
        model.prior == uncapped_model.prior
        and (model.weights == uncapped_model.weights).all()
    )


@pytest.mark.parametrize(("lift", "least"), [(0, 1), (2, 1.5), (9, 2), (-9, 0)])
def test_newton_minimises_max_of_two_risks(lift, least):
    def compute_risks(x: np.ndarray) -> tuple[Risk, Risk]:
        return Risk(x[0] ** 2, 2 * x, 2 * np.eye(1)), Risk(
            (x[0] - 2) ** 2 + lift, 2 * (x - 2), 2 * np.eye(1)
        )

    assert minimise_newton(compute_risks, np.array([7.0])) == pytest.approx(
        [least], abs=1e-4
    )


def test_sample_corpus_quality_is_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored_df = quality_scores(spark, medium_dir)
    labels_df = read_table(spark, medium_dir, "labels")
    joined_df = labels_df.join(scored_df, "doc_id")
    acceptance_rates = dict(
        joined_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.9 and acceptance_rates[0] < 0.1
    flipped_labels_df = joined_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scored_df.collect()
    )
