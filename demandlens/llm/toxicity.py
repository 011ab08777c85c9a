"""Toxic text classification using positive-unlabelled (PU) learning.

Unlabelled text is a mixture with a known fraction of toxic text, the *prior*. The loss on clean
text is therefore estimated as the loss on unlabelled text minus the prior times the loss on toxic
examples. It is kept non-negative, since a negative estimate indicates overfitting (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The classifier is linear over binary *features*: the presence of words and their byte prefixes.
Weights are non-negative, so adding benign text can never lower a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.rows import null_as_empty, pack_rows, stash, unpack_rows
from demandlens.llm.tokens import (
    WORD_NO_PUNCT_BYTE_CLASSES,
    HASH_MULTIPLIER,
    fingerprint,
    limit_arrow_batch_size,
    concat_texts,
    apply_text_udf,
    slices,
    tokenize,
)
from demandlens.operators.ranking import top_k
from demandlens.sources.workspace import scratch_space

_STEM_BYTES = range(4, 9)
_SHINGLE_WORDS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample and feature limits together bound memory use."""

    max_positives: int = 10_000
    max_unlabelled: int = 20_000
    min_evidence: float = (
        6.0  # Minimum log-likelihood gain for a feature to be selected.
    )
    steps: int = 300
    step_size: float = 0.1


class ToxicityModel(NamedTuple):
    """Sorted feature fingerprints, their weights, and the bias (the logit with no features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class PresenceMatrix(NamedTuple):
    """A sparse binary matrix with ``texts`` rows and a 1 at each ``(text, feature)`` coordinate."""

    text: np.ndarray
    feature: np.ndarray
    texts: int

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the sigmoid of each text's logit."""
        logits = np.bincount(self.text, weights[self.feature], self.texts) + bias
        return (1 + np.tanh(logits / 2)) / 2

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. ``parameters`` is the weights, then the bias."""
        scores = self.scores(parameters[:-1], parameters[-1])
        logit_grads = scores * (1 - scores) / self.texts
        weight_grads = np.bincount(
            self.feature, logit_grads[self.text], len(parameters) - 1
        )
        return scores.mean(), np.append(weight_grads, logit_grads.sum())


def fit_toxicity(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on both ``text`` columns. ``prior`` is the toxic fraction of ``unlabelled_df``.

    Each input is deduplicated and sampled deterministically by text hash. If either input is
    empty or the prior is 0, training is skipped and the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be between 0 and 1")
    with scratch_space(positives_df.sparkSession):
        sample_dfs = (
            _sample_distinct_texts(positives_df, training.max_positives),
            _sample_distinct_texts(unlabelled_df, training.max_unlabelled),
        )
        sizes = [sample_df.count() for sample_df in sample_dfs]
        if not (prior and all(sizes)):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        features = _select_features(*sample_dfs, sizes[0] / sizes[1], training)
        positives, unlabelled = (
            _collect_presence_matrix(sample_df, features) for sample_df in sample_dfs
        )
    parameters = minimise_risk(positives, unlabelled, len(features), prior, training)
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Null and empty texts score the same as any text with no features. No shuffle is required.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_presence_matrix(texts, model.features).scores(
                model.weights, model.bias
            )
        )

    scored_df = pack_rows(
        limit_arrow_batch_size(docs_df),
        apply_text_udf(score, "double", "text").alias("score"),
    )
    return unpack_rows(
        scored_df, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def minimise_risk(
    positives: PresenceMatrix,
    unlabelled: PresenceMatrix,
    features: int,
    prior: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss with Adam; return weights and bias."""
    parameters = np.append(np.zeros(features), np.log(prior / max(1 - prior, 0.01)))
    first_moment = second_moment = 0
    for step in range(1, training.steps + 1):
        positive_mean, positive_grad = positives.mean_score(parameters)
        unlabelled_mean, unlabelled_grad = unlabelled.mean_score(parameters)
        clean_risk = unlabelled_mean - prior * positive_mean
        clean_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            clean_grad - prior * positive_grad if clean_risk >= 0 else -clean_grad
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters -= training.step_size * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _sample_distinct_texts(docs_df: DataFrame, sample_size: int) -> DataFrame:
    """Take the ``sample_size`` distinct texts with the smallest hashes, then drop near-duplicates.

    Otherwise, every word of a heavily duplicated toxic text would look toxic. Near-duplicates almost
    always share their minimum or maximum shingle hash, so only one text is kept per such hash.
    """
    texts_df = docs_df.select(null_as_empty("text").alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    hashes_df = texts_df.select("draw").distinct().orderBy("draw").limit(sample_size)
    sample_df = texts_df.filter(
        F.col("draw") <= hashes_df.agg(F.max("draw")).first()[0]
    )
    sample_df = sample_df.withColumn(
        "ends", apply_text_udf(_min_max_shingle_hashes, "low long, high long", "text")
    )
    for dedup_key in ("ends.low", "ends.high"):
        sample_df = top_k(sample_df, [dedup_key], ["draw", "text"], 1)
    return stash(limit_arrow_batch_size(sample_df.select("text")), "training-sample")


def _select_features(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    size_ratio: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Select features that are significantly more frequent in positive than in unlabelled texts."""
    positive_counts_df, unlabelled_counts_df = (
        sample_df.mapInArrow(_count_features, "feature bigint, texts bigint")
        for sample_df in (positives_df, unlabelled_df)
    )
    counts_df = positive_counts_df.withColumnRenamed("texts", "toxic").unionByName(
        unlabelled_counts_df, allowMissingColumns=True
    )
    observed = F.sum("toxic")
    expected = F.greatest(F.sum("texts"), F.lit(1)) * size_ratio
    evidence = F.when(
        observed > expected,
        observed * F.log(observed / expected) - (observed - expected),
    )
    features_df = counts_df.groupBy("feature").agg(evidence.alias("evidence"))
    features_df = features_df.filter(F.col("evidence") >= training.min_evidence)
    return np.sort(features_df.select("feature").toArrow()["feature"].to_numpy())


def _collect_presence_matrix(
    sample_df: DataFrame, features: np.ndarray
) -> PresenceMatrix:
    """Collect the sample's features in a fixed order so floating-point sums are reproducible."""
    features_col = apply_text_udf(
        partial(_list_features, features), "array<int>", "text"
    )
    table = (
        sample_df.select(F.xxhash64("text"), features_col)
        .toDF("draw", "found")
        .toArrow()
    )
    feature_lists = table.sort_by("draw")["found"].combine_chunks()
    return PresenceMatrix(
        feature_lists.value_parent_indices().to_numpy(),
        feature_lists.flatten().to_numpy(),
        len(feature_lists),
    )


def _min_max_shingle_hashes(texts: pa.Array) -> pa.Array:
    tokens = tokenize(texts, WORD_NO_PUNCT_BYTE_CLASSES)
    shingles, is_valid = tokens.ngrams(_SHINGLE_WORDS)
    is_valid |= tokens.counts[tokens.owners] < _SHINGLE_WORDS
    extrema = np.zeros((2, len(texts)), np.uint64)
    for maxima, hashes in zip(extrema, (~shingles, shingles)):
        np.maximum.at(maxima, tokens.owners[is_valid], hashes[is_valid])
    return pa.StructArray.from_arrays(extrema.view(np.int64), ["low", "high"])


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's text and word indices, and the fingerprints of each word and its stems."""
    casefolded = [
        text.decode(errors="replace").casefold().encode() for text in texts.to_pylist()
    ]
    tokens = tokenize(
        pa.array(casefolded, pa.large_binary()), WORD_NO_PUNCT_BYTE_CLASSES
    )
    content, offsets = concat_texts(tokens.vocabulary)
    prefixes = np.ndarray(len(content), "<u8", content + bytes(7), strides=(1,))[
        offsets[:-1]
    ]
    word_hashes = fingerprint(tokens.vocabulary)
    stem_hashes = (
        np.where(
            np.diff(offsets) > size,
            (prefixes & np.uint64(256**size - 1)) * HASH_MULTIPLIER,
            word_hashes,
        )
        for size in _STEM_BYTES
    )
    return (
        tokens.owners,
        tokens.codes,
        np.column_stack([word_hashes, *stem_hashes]).view(np.int64),
    )


def _build_presence_matrix(texts: pa.Array, features: np.ndarray) -> PresenceMatrix:
    text_ids, word_ids, fingerprints = _word_features(texts)
    feature_ids = np.searchsorted(features, fingerprints)
    feature_ids[np.append(features, 0)[feature_ids] != fingerprints] = len(features)
    has_feature = (feature_ids < len(features)).any(axis=1)[word_ids]
    rows, cols = _distinct_pairs(
        text_ids[has_feature], feature_ids[word_ids[has_feature]], len(features) + 1
    )
    return PresenceMatrix(
        rows[cols < len(features)], cols[cols < len(features)], len(texts)
    )


def _list_features(features: np.ndarray, texts: pa.Array) -> pa.Array:
    matrix = _build_presence_matrix(texts, features)
    offsets = np.searchsorted(matrix.text, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix.feature.astype(np.int32)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            text_ids, word_ids, fingerprints = _word_features(texts)
            features, feature_ids = np.unique(fingerprints, return_inverse=True)
            feature_ids = feature_ids.reshape(fingerprints.shape)
            _, present_ids = _distinct_pairs(
                text_ids, feature_ids[word_ids], len(features) + 1
            )
            yield pa.record_batch(
                {"feature": features, "texts": np.bincount(present_ids)}
            )


def _distinct_pairs(
    text_ids: np.ndarray, feature_ids: np.ndarray, num_features: int
) -> tuple:
    """Pair each text id with the feature ids in its row and return the sorted distinct pairs."""
    pairs = np.sort(text_ids[:, None] * num_features + feature_ids, axis=None)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], num_features)
