"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

import math
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.llm import queries
from demandlens.llm.toxicity import (
    PresenceMatrix,
    TrainingConfig,
    fit_toxicity,
    minimise_risk,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)

INSULTS = ("grobnak", "zwölp", "fleeb")


def text(number: int) -> str:
    """Generate a text that is toxic when ``number`` is a multiple of five."""
    return generate_text(number, 40) + (
        f" {INSULTS[number % 3]}!" if number % 5 == 0 else ""
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_df = documents(spark, [(n, text(n)) for n in range(0, 400, 5)])
    unlabelled_df = documents(
        spark, [(n, text(n)) for n in range(1500)] + [(None, None)] * 900
    )
    return fit_toxicity(
        toxic_df, unlabelled_df, prior=0.2, training=TrainingConfig(max_unlabelled=1000)
    )


def plain_features(text: str) -> set:
    normalised = text.casefold().translate(
        dict.fromkeys(map(ord, string.punctuation), " ")
    )
    words = normalised.encode().split()
    return {
        *words,
        *(word[:n] + b"-" for word in words for n in range(4, min(len(word), 9))),
    }


def reference_scores(
    toxic: list, unlabelled: list, texts: list, prior: float, config: TrainingConfig
):
    """Score texts using set-based feature selection and a dense Adam fit of the non-negative PU risk."""
    toxic_counts, unlabelled_counts = (
        Counter(f for t in corpus for f in plain_features(t))
        for corpus in (toxic, unlabelled)
    )

    def compute_evidence(feature: bytes) -> float:
        count = toxic_counts[feature]
        expected = max(unlabelled_counts[feature], 1) * len(toxic) / len(unlabelled)
        return (
            count * math.log(count / expected) - count + expected
            if count > expected
            else 0
        )

    selected_features = [
        feature
        for feature in toxic_counts
        if compute_evidence(feature) >= config.min_evidence
    ]
    x_toxic, x_unlabelled, x_test = (
        np.array(
            [
                [*(f in features for f in selected_features), 1]
                for features in map(plain_features, corpus)
            ],
            float,
        )
        for corpus in (toxic, unlabelled, texts)
    )
    weights = np.append(np.zeros(len(selected_features)), math.log(prior / (1 - prior)))
    first_moment = second_moment = 0
    for step in range(1, config.steps + 1):
        p, u = (1 / (1 + np.exp(-x @ weights)) for x in (x_toxic, x_unlabelled))
        toxic_gradient = prior * (p * (1 - p)) @ x_toxic / len(p)
        clean_gradient = (u * (1 - u)) @ x_unlabelled / len(u) - toxic_gradient
        gradient = (
            clean_gradient - toxic_gradient
            if u.mean() >= prior * p.mean()
            else -clean_gradient
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights -= config.step_size * first_moment / (1 - 0.9**step) / scale
        weights[:-1] = weights[:-1].clip(0)
    return 1 / (1 + np.exp(-x_test @ weights))


def test_scores_match_dense_reference_implementation(spark):
    toxic = [text(n) for n in range(0, 300, 5)]
    unlabelled = [text(n) for n in range(400)]
    test_texts = [*map(text, range(900, 930)), "", "Grobnaks? FLEEB."]
    config = TrainingConfig(steps=40)
    model = fit_toxicity(
        *(documents(spark, enumerate(t)) for t in (toxic, unlabelled)), 0.2, config
    )
    scored = sorted(
        score_toxicity(documents(spark, enumerate(test_texts)), model).collect()
    )
    expected = reference_scores(toxic, unlabelled, test_texts, 0.2, config)
    assert [row.score for row in scored] == pytest.approx(expected) and np.ptp(
        expected
    ) > 0.5


def test_classifies_held_out_texts_correctly(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(n, text(n)) for n in range(2000, 2300)]), model
    )
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored_df.collect())


def test_scores_edge_case_rows(spark, model):
    long_text = generate_text(1, 200_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} ZWÖLP",
        "grobnakish",
        "fleeb",
        "fleeb",
    ]
    scored = score_toxicity(
        documents(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert all(0 <= row.score <= 1 for row in scored)
    assert_conflicting_columns_preserved(scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_near_duplicate_examples_do_not_make_benign_words_toxic(spark):
    near_duplicates = [
        (n, f"{replace_random_words(generate_text(-1, 200), n, 1)} fleeb")
        for n in range(300)
    ]
    toxic, unlabelled = (
        [(n, text(n)) for n in range(0, 1500, step)] + near_duplicates
        for step in (5, 1)
    )
    model = fit_toxicity(
        documents(spark, toxic), documents(spark, unlabelled), prior=1 / 3
    )
    scored_df = score_toxicity(
        documents(spark, [(1, generate_text(-1, 200)), near_duplicates[0]]), model
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 1]


def test_scores_are_zero_without_positive_examples(spark):
    docs_df = documents(spark, [(1, "fleeb"), (2, None)])
    empty_model = fit_toxicity(documents(spark, []), docs_df, prior=0.2)
    assert [row.score for row in score_toxicity(docs_df, empty_model).collect()] == [
        0,
        0,
    ]


def test_risk_stays_non_negative_when_model_can_overfit():
    one_hot = PresenceMatrix(np.arange(50), np.arange(50), 50)
    all_zeros = PresenceMatrix(np.zeros(0, int), np.zeros(0, int), 500)
    weights = minimise_risk(one_hot, all_zeros, 50, 0.3, TrainingConfig())
    clean_risk = all_zeros.mean_score(weights)[0] - 0.3 * one_hot.mean_score(weights)[0]
    assert clean_risk > -0.03


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, sample_tables, tmp_path
):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    labels_df = queries.read_table(spark, sample_tables, "labels")
    held_out_rows = [row for row in labels_df.collect() if scored[row.doc_id].held_out]
    num_errors = sum(row.toxic != scored[row.doc_id].predicted for row in held_out_rows)
    assert num_errors < sum(row.toxic for row in held_out_rows) / 2

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out_rows])
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert {
        r.doc_id: r for r in queries.toxicity_scores(spark, str(tmp_path)).collect()
    } == scored
