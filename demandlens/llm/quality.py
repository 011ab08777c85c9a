"""Text quality scoring by the likelihood ratio between a trusted corpus and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023). Instead of resampling, each
document's mean log-likelihood ratio is compared with a fixed threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.rows import pack_rows, unpack_rows
from demandlens.llm.tokens import (
    HASH_MULTIPLIER,
    WORD_BYTE_CLASSES,
    WORD_AND_PUNCT_BYTE_CLASSES,
    limit_arrow_batch_size,
    apply_text_udf,
    slices,
    tokenize,
)

BUCKET_BITS = 14

# Weight of the raw model mixed into the trusted model, which caps the penalty for any n-gram.
_RAW_SMOOTHING_WEIGHT = 0.1

_SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = bytes(
    byte for byte in range(256) if not WORD_BYTE_CLASSES[byte] or byte >> 6 == 2
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Raw corpora are mostly good text, so good documents score slightly above or below 0.
    ``min_log_ratio``, in nats per n-gram, is set a little lower to retain them.
    """

    min_log_ratio: float = -0.1
    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, bits: int = BUCKET_BITS
) -> np.ndarray:
    """Compute log(trusted probability / raw probability) for each of ``2**bits`` hash buckets.

    All texts in both DataFrames are counted. If there is no trusted text, all log ratios are 0.
    """
    counts = np.zeros((2, 2**bits))
    trusted, raw = (
        limit_arrow_batch_size(docs.select("text"))
        .mapInArrow(partial(_count_buckets, bits), "bucket bigint, count bigint")
        .withColumn("corpus", F.lit(corpus_index))
        for corpus_index, docs in enumerate((trusted, raw))
    )
    totals = trusted.union(raw).groupBy("corpus", "bucket").sum("count")
    for corpus, bucket, count in totals.collect():
        counts[corpus, bucket] = count

    raw_probs = (counts[1] + 1) / (counts[1].sum() + 2**bits)
    trusted_probs = (counts[0] + 2**bits * raw_probs) / (counts[0].sum() + 2**bits)
    return np.log(
        (1 - _RAW_SMOOTHING_WEIGHT) * trusted_probs / raw_probs + _RAW_SMOOTHING_WEIGHT
    )


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add count metrics, the mean ``log_ratio`` per n-gram, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a window that repeats within the text). A text fails the base rules
    if it is too short or too repetitive; null and empty texts fail with all metrics 0. The log
    ratio threshold is inclusive. Each row is scored independently, without a shuffle.
    """
    schema = (
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS) + ", log_ratio double"
    )
    compute_metrics = partial(_compute_quality_metrics, log_ratios, rules.repeat_window)
    metrics = apply_text_udf(compute_metrics, schema, "text").alias("figures")
    rows = pack_rows(limit_arrow_batch_size(docs), metrics).select("row", "figures.*")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return unpack_rows(
        rows,
        **{name: F.col(name) for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & (F.col("log_ratio") >= rules.min_log_ratio),
        log_ratio=F.col("log_ratio"),
    )


def _hash_ngrams_to_buckets(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    tokens = tokenize(texts, WORD_AND_PUNCT_BYTE_CLASSES)
    bigrams, is_complete = tokens.ngrams(2)
    buckets = np.concatenate([tokens.fingerprints, bigrams[is_complete]]) >> (64 - bits)
    return buckets.view(np.int64), np.concatenate(
        [tokens.owners, tokens.owners[is_complete]]
    )


def _count_buckets(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**bits, np.int64)
    for batch in batches:
        for texts in slices(batch["text"]):
            counts += np.bincount(
                _hash_ngrams_to_buckets(texts, bits)[0], minlength=2**bits
            )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compute_quality_metrics(
    log_ratios: np.ndarray, window: int, texts: pa.Array
) -> pa.Array:
    buckets, text_indices = _hash_ngrams_to_buckets(
        texts, len(log_ratios).bit_length() - 1
    )
    ngram_counts = np.bincount(text_indices, minlength=len(texts))
    log_ratio = np.bincount(text_indices, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )

    n_words, n_repeat_words = _word_counts(texts, window)
    surface_counts = np.array(
        [_surface_counts(text) for text in texts.to_pylist()], np.int64
    )
    columns = [n_words, *surface_counts.reshape(-1, 3).T, n_repeat_words, log_ratio]
    return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, "log_ratio"])


def _word_counts(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's total words and the words covered by a window that repeats within it."""
    words = tokenize(texts, WORD_BYTE_CLASSES)
    window_hashes, is_complete = words.ngrams(window)
    starts = np.flatnonzero(is_complete)
    keys = (
        window_hashes[starts] + words.owners[starts].view(np.uint64) * HASH_MULTIPLIER
    )
    _, key_indices, occurrences = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(window_hashes), bool)
    is_repeated[starts[occurrences[key_indices] > 1, None] + np.arange(window)] = True
    return words.counts, np.bincount(words.owners[is_repeated], minlength=len(texts))


def _surface_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )
