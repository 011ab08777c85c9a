"""Repeated-passage removal matches a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens.llm import queries
from demandlens.llm.repeats import remove_repeats, remove_byte_ranges
from demandlens.llm.suffix_array import suffix_array
from demandlens.llm.tokens import fingerprint
from demandlens.llm.units import ByteUnit, WordUnit
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)


def get_word_ngrams(content: bytes, length: int | None) -> list[tuple]:
    """Return every word n-gram of the given length with its start and end byte offsets."""
    words = list(re.finditer(rb"\S+", content))
    ngrams = (
        [words[i : i + length] for i in range(len(words) - length + 1)]
        if length
        else []
    )
    return [
        (tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
        for ngram in ngrams
    ]


def brute_force(texts: list, length: int, min_words: int | None = None) -> dict:
    """Map each text to its expected removed byte ranges and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + length]
        for content in encoded
        for i in range(len(content) - length + 1)
    )
    counts.update(
        ngram
        for content in encoded
        for ngram, *_ in get_word_ngrams(content, min_words)
    )
    results = {}
    for text, content in zip(texts, encoded):
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        for ngram, start, end in get_word_ngrams(content, min_words):
            if counts[ngram] > 1:
                mask[start:end] = b"\1" * (end - start)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(content)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        results[text] = [(span[0], span[-1] + 1) for span in spans], kept_bytes
    return results


def assert_matches_brute_force(spark, rows, length, **options) -> list:
    actual = remove_repeats(documents(spark, rows), length, **options).collect()
    expected = brute_force([text for _, text in rows], length, options.get("min_words"))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            [tuple(span) for span in row.removed],
            bytes(row.kept_bytes),
        ) == expected[row.text]
    assert_conflicting_columns_preserved(actual)
    return actual


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(0, 999), max_size=30)
)
def test_suffix_array_sorts_all_suffixes(symbols):
    assert suffix_array(symbols) == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([ByteUnit, WordUnit]),
    st.integers(1, 70),
    st.lists(
        st.tuples(st.sets(st.integers(0, 79), max_size=3), st.integers(1, 2)),
        max_size=6,
    ),
)
def test_finds_unique_windows_in_bucket_of_near_duplicates(unit, length, variants):
    """Each position uses distinct symbols, so equal windows have the same offset from their anchors."""
    texts = [[i + 128 * (i in changed) for i in range(80)] for changed, _ in variants]
    copy_counts = np.array([count for _, count in variants], np.int64)
    windows = {
        (text_id, i): tuple(text[i : i + length])
        for text_id, text in enumerate(texts)
        for i in range(81 - length)
    }
    counts = Counter(
        window
        for (text_id, _), window in windows.items()
        for _ in range(copy_counts[text_id])
    )
    chunks = [
        bytes(text) if unit is ByteUnit else b" ".join(b"%d" % n for n in text)
        for text in texts
    ]
    spans = zip(
        *unit.unique_windows(chunks, np.full(len(chunks), 5), copy_counts, length)
    )
    actual = [(text_id, i) for text_id, start, end in spans for i in range(start, end)]
    assert actual == [
        position for position, window in windows.items() if counts[window] == 1
    ]


def test_handles_edge_case_rows_and_all_repeat_types(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{other_passage[:399]}F"),
        (4, f"G{other_passage[:399]}H"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, "xyz " * 3000),
        (8, generate_text(3, 90) + "|" + generate_text(3, 90)),
        (
            9,
            f"{generate_text(4, 11_300)} {generate_text(5, 100)} {generate_text(6, 30_000)} {generate_text(5, 100)}",
        ),
        (10, passage[500:750]),
        (11, passage[750:1000]),
        (12, passage[500:1000]),
        (13, None),
        (14, ""),
        (15, generate_text(7, 100)),
        (15, generate_text(7, 100)),
        (16, generate_text(8, 100)),
        (16, generate_text(9, 100) + "\0" * 500),
        (None, "é" + generate_text(10, 100)),
        (None, "©" + generate_text(10, 100)),
    ]
    rows_by_id = {
        row.doc_id: row for row in assert_matches_brute_force(spark, rows, 400)
    }
    assert [bytes(rows_by_id[n].kept_bytes) for n in (1, 6, 8, 15)] == [
        b"AB",
        b"",
        b"|",
        b"",
    ]
    assert not any(rows_by_id[n].removed for n in (3, 5, 12))


def test_splitting_skewed_anchors_preserves_all_windows(spark):
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    near_duplicates = [replace_random_words(base, seed, 3) for seed in range(60)]
    padded_passages = [
        f"{generate_text(n, 30, 3)} {passage} {generate_text(-n, 31, 3)}"
        for n in range(1, 60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(near_duplicates + padded_passages)), 120, bucket_pieces=4
    )


@pytest.mark.parametrize("length", [1, 11, 33])
def test_random_texts_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aaaaaaab", k=rng.randrange(150))) + "é" for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "z"])), length, bucket_pieces=8
    )


def test_removes_repeated_word_ngrams_below_byte_threshold(spark):
    at_threshold = generate_text(1, 51, 99)
    below_threshold = generate_text(2, 50, 99)
    long_text = generate_text(3, 20_000)
    rows = [
        (1, f"é {at_threshold} one {below_threshold} x"),
        (2, f"two {below_threshold} y\n{at_threshold}\n"),
        (3, at_threshold.replace(" ", " \t\n")),
        (4, f"glued{at_threshold}"),
        (5, f"{long_text} {at_threshold} {generate_text(4, 200)}"),
        (6, f"three{generate_text(4, 200)}four"),
        (7, "a " * 51),
        (8, "b " * 52),
        (9, "字" * 200),
        (10, " ".join(long_text.split()[16_360:16_415])),
        (11, None),
        (12, " "),
        (None, generate_text(5, 60, 99)),
        (None, generate_text(5, 60, 99)),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in assert_matches_brute_force(spark, rows, 400, min_words=51)
    }
    assert (
        len(at_threshold) < 400
        and rows_by_id[1].kept_bytes == f"é  one {below_threshold} x".encode()
    )
    assert not any(rows_by_id[n].kept_bytes for n in (3, 9, 10, None))
    assert not any(rows_by_id[n].removed for n in (4, 7, 11, 12))


def test_word_windows_with_small_vocabulary(spark):
    rows = [(n, generate_text(n, n, 3)) for n in range(50)]
    assert_matches_brute_force(spark, rows, 23, min_words=7, bucket_pieces=8)


def test_32_bit_hash_collision_is_not_treated_as_repeat(spark):
    words = [f"x{i}" for i in range(400_000)]
    hashes = fingerprint(pa.array(words, pa.binary())).astype(np.uint32)
    order = np.argsort(hashes)
    collision_index = np.flatnonzero(np.diff(hashes[order]) == 0)[0]
    left, right = (words[i] for i in order[collision_index : collision_index + 2])
    rows = [
        (n, f"{generate_text(1, 50, 9)} {word}") for n, word in enumerate([left, right])
    ]
    assert not any(
        row.removed
        for row in assert_matches_brute_force(spark, rows, 400, min_words=51)
    )


def test_splitting_skewed_word_anchors_preserves_all_windows(spark):
    base = generate_text(1, 150).replace("w1", "é")
    rows = [
        (n, replace_random_words(base, n, 3).replace(" ", " \n"[n % 2], 70))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, 5000, min_words=51, bucket_pieces=4)


def test_empty_input_returns_empty_result(spark):
    assert (
        assert_matches_brute_force(spark, [], 400, min_words=51)
        == assert_matches_brute_force(spark, [], 400)
        == []
    )


def test_partially_removed_multibyte_character_is_dropped(spark):
    rows = [("aéb😀c", [(2, 3), (5, 6)]), ("é😀", [(0, 2)]), ("éé", [(0, 1), (3, 4)])]
    rows.append((None, []))
    df = spark.createDataFrame(
        rows, "text string, removed array<struct<first int, end int>>"
    )
    cleaned_df = df.select(remove_byte_ranges(F.col("text"), F.col("removed")))
    assert [text for (text,) in cleaned_df.collect()] == ["abc", "😀", "", None]


def test_query_matches_brute_force_on_sample_documents(spark, small_tables):
    texts = dict(
        queries.read_table(spark, small_tables, "documents")["doc_id", "text"].collect()
    )
    expected = brute_force(list(texts.values()), 400)
    actual = queries.repeated_passages(spark, small_tables).collect()
    assert len(actual) == len(texts) and any(row.n_spans for row in actual)
    words = {doc_id: text.encode().split() for doc_id, text in texts.items()}
    ngrams = {
        n: list(zip(*(doc_words[offset:] for offset in range(51))))
        for n, doc_words in words.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    for doc_id, *stats, n_repeated_words, has_repeat in actual:
        size, (spans, kept_bytes) = len(texts[doc_id].encode()), expected[texts[doc_id]]
        assert stats == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        starts = (
            start for start, ngram in enumerate(ngrams[doc_id]) if counts[ngram] > 1
        )
        repeated_positions = {
            start + offset for start in starts for offset in range(51)
        }
        assert (n_repeated_words, has_repeat) == (
            len(repeated_positions),
            bool(repeated_positions or spans),
        )


def test_repeated_words_can_be_listed_without_removing_them(spark):
    passage = generate_text(1, 51, 9)
    docs_df = documents(
        spark, [(1, f"a {passage} b"), (2, f"{passage}\n{passage}"), (3, None)]
    )
    actual = sorted(remove_repeats(docs_df, min_words=51, remove_words=False).collect())
    assert [row.repeated_words for row in actual] == [[(1, 52)], [(0, 102)], []]
    assert not any(row.removed for row in actual)
