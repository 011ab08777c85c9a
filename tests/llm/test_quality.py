"""Tests that quality metrics match brute force and the likelihood ratio flags low-quality text."""

import math
import re
from collections import Counter

import pytest

from demandlens.llm import queries
from demandlens.llm.quality import QualityRules, fit_log_ratios, score_quality
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> list:
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    ]


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n\n\t",
        "a b\x1cc\x0bd 😀é #*$%&|<>!",
        "x\n \nx\n \nx\r\nx",
        "a a a a a a",
        "a b c d e A b c d e",
        generate_text(1, 9),
        generate_text(1, 10),
        generate_text(1, 10),
        f"a b c d e {generate_text(2, 40)} a b c d e",
        f"a b c d e {generate_text(2, 39)} a b c d e",
        f"a b c d e {generate_text(3, 250_000)} a b c d e",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    scored_rows = score_quality(
        docs, fit_log_ratios(documents(spark, []), docs)
    ).collect()
    assert [[row[name] for name in METRIC_COLUMNS] for row in scored_rows] == [
        *map(brute_force, texts)
    ]
    assert [row.kept for row in scored_rows[7:]] == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]
    assert all(row.log_ratio == pytest.approx(0) for row in scored_rows)
    assert_conflicting_columns_preserved(scored_rows)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_log_ratios(docs, docs)).collect() == []


def test_log_ratio_is_averaged_per_ngram_and_threshold_is_inclusive(spark):
    rows = [(1, "good " * 50_000), (2, "junk " * 50_000), (3, "junk " * 500)]
    docs = documents(spark, rows)
    ratios = fit_log_ratios(docs.filter("doc_id = 1"), docs)
    good_score, long_junk_score, short_junk_score = (
        row.log_ratio for row in score_quality(docs, ratios).collect()
    )
    assert (
        good_score > 0.5
        and long_junk_score < -1
        and short_junk_score == pytest.approx(long_junk_score, rel=0.01)
    )
    rules = QualityRules(min_log_ratio=good_score, max_repeat_percent=100)
    assert [
        row.doc_id for row in score_quality(docs, ratios, rules).collect() if row.kept
    ] == [1]


def test_predictions_match_labels_on_held_out_documents(spark, sample_tables, tmp_path):
    labels = queries.read_table(spark, sample_tables, "labels")
    labels.filter("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    scored_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(tmp_path)).collect()
    }
    for doc in queries.read_table(spark, sample_tables, "documents").collect():
        assert [
            scored_by_id[doc.doc_id][name] for name in METRIC_COLUMNS
        ] == brute_force(doc.text)
    held_out = [
        (scored_by_id[row.doc_id], row.quality)
        for row in labels.filter("doc_id % 3 = 0").collect()
    ]
    correct = [row.kept == label for row, label in held_out if not row.base_failed]
    assert sum(correct) >= 0.98 * len(correct)


def test_hashed_log_ratio_matches_exact_ngram_counts(spark):
    def extract_ngrams(text: str) -> list:
        words = text.split()
        return [*words, *zip(words, words[1:])]

    # There are far more buckets than distinct n-grams, so this input has no hash collisions.
    bits = 16
    trusted = [generate_text(n, 3000, 4) for n in range(5)]
    raw = [*trusted, *(generate_text(n, 3000, 7) for n in range(5, 10))]
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    )

    def compute_log_ratio(ngram) -> float:
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + 2**bits)
        p_trusted = (trusted_counts[ngram] + 2**bits * p_raw) / (
            trusted_counts.total() + 2**bits
        )
        return math.log(0.9 * p_trusted / p_raw + 0.1)

    docs = documents(spark, enumerate(raw))
    ratios = fit_log_ratios(documents(spark, enumerate(trusted)), docs, bits)
    actual = [row.log_ratio for row in sorted(score_quality(docs, ratios).collect())]
    expected = [
        sum(map(compute_log_ratio, ngrams)) / len(ngrams)
        for ngrams in map(extract_ngrams, raw)
    ]
    assert actual == pytest.approx(expected) and min(actual) < 0 < max(actual)
