"""Spelling groups match a brute-force pairwise comparison. All test words are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens.llm import letter_trie, spelling
from demandlens.llm.letter_trie import NUM_LETTER_GROUPS, LetterTrie
from demandlens.llm.spelling import (
    SpellingConfig,
    group_spellings,
    find_similar_word_pairs,
    word_occurrences,
)
from tests.llm.corpus import documents, with_conflicting_columns

UNFILTERED_SPELLING = SpellingConfig(min_length=1, min_count=1)


def is_one_edit_apart(left: str, right: str) -> bool:
    left, right = sorted((left, right), key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    deletions = (right[:n] + right[n + 1 :] for n in range(len(right)))
    return len(right) == len(left) + 1 and left in deletions


def brute_force_near_pairs(words) -> list[tuple]:
    return [pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)]


def reference_groups(counts: dict[str, int], pairs: list[tuple]) -> list[tuple]:
    neighbours = defaultdict(list)
    for left, right in pairs:
        neighbours[left].append(right)
        neighbours[right].append(left)
    most_frequent = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def make_word_occurrences(spark, counts: dict):
    rows = [(word,) for word in Counter(counts).elements()]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "word string")
    ).withColumn("n", F.lit("n"))


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@settings(deadline=None)
@given(
    st.sets(st.text("abyé\U0001f600", min_size=1, max_size=5), min_size=1, max_size=120)
)
def test_trie_finds_each_similar_pair_once(words):
    words = list(words)
    trie = LetterTrie(words, np.zeros(len(words)), range(NUM_LETTER_GROUPS))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(letter_trie, "_BATCH", 7)
        pairs = [
            pair
            for edits in trie.near_words()
            for pair in zip(edits.shorter, edits.longer)
        ]
    assert sorted(
        tuple(sorted((words[a], words[b]))) for a, b in pairs
    ) == brute_force_near_pairs(words)


def test_trie_search_allows_at_most_one_extra_and_one_missing_letter():
    words = [
        "a" * a + "b" * b + "c" * c
        for a in range(1, 5)
        for b in range(4)
        for c in range(4)
    ]
    trie = LetterTrie(words, np.zeros(len(words)), range(NUM_LETTER_GROUPS))
    num_candidate_pairs = sum(
        (left - right).total() <= 1 and (right - left).total() <= 1
        for left, right in combinations(map(Counter, words), 2)
    )
    assert sum(
        len(left) for left, _ in trie.neighbouring_leaves()
    ) == num_candidate_pairs + len(words)


def test_grouping_handles_ties_thresholds_and_transitive_variants(either_spark):
    counts = {
        **{
            "spelling": 20_000,
            "speling": 2000,
            "spelinx": 200,
            "spelixx": 20,
            "xspelixx": 2,
        },
        **{"colourful": 19, "colorful": 2, "gréyish": 20, "greyish": 20, "grayish": 2},
        **{"solitary": 5, "solitarx": 1, "sixsix": 90, "sixsixx": 2, None: 3, "": 3},
    }
    groups = collect_sorted(
        group_spellings(make_word_occurrences(either_spark, counts))
    )
    eligible_counts = {
        word: n for word, n in counts.items() if len(word or "") >= 7 and n >= 2
    }
    assert groups == reference_groups(
        eligible_counts, brute_force_near_pairs(eligible_counts)
    )
    assert ("xspelixx", "spelixx", "spelling", 2, 1, 20) in groups
    assert ("grayish", "greyish", "greyish", 2, 2, 20) in groups
    assert ("colorful", None, "colorful", 2, 1, None) in groups


@pytest.mark.parametrize("task_letters", [10**6, 30])
def test_splitting_subtrees_does_not_drop_or_duplicate_pairs(spark, task_letters):
    rng = random.Random(5)
    words = {
        "".join(rng.choices("abcyß\U0001f600", k=rng.randint(1, 6)))
        for _ in range(1200)
    }
    config = SpellingConfig(min_length=1, min_count=1, task_letters=task_letters)
    pairs = find_similar_word_pairs(
        make_word_occurrences(spark, dict.fromkeys(words, 1)), config
    ).collect()
    assert sorted(
        tuple(sorted((row.word, row.other))) for row in pairs
    ) == brute_force_near_pairs(words)


def test_oversized_anagram_subtree_is_split_to_fit_task_limit(spark):
    anagrams = [("".join(letters), 2) for letters in permutations("abcdefg")]
    vocabulary_df = spark.createDataFrame(anagrams, "word string, n bigint")
    split_df = spelling._split_oversized_subtrees(
        spelling._assign_subtrees(vocabulary_df), limit=700
    )
    assert split_df.groupBy("subtree").count().agg(F.max("count")).first()[0] <= 100


def test_extracts_words_from_edge_case_documents(spark):
    long_word = "ab" * 10_000
    texts = [
        "Straße STRASSE ÉTÉ naïve×2 don't",
        None,
        "",
        f"{'so ' * 100_000}{long_word} {long_word}c",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "Ēlan")]
    words_df = word_occurrences(documents(spark, rows))
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    assert counts["ÉtÉ"] == 2
    assert collect_sorted(
        group_spellings(words_df, UNFILTERED_SPELLING)
    ) == reference_groups(counts, brute_force_near_pairs(counts))


def test_empty_input_returns_empty_result(spark):
    groups_df = group_spellings(word_occurrences(documents(spark, [])))
    assert (
        groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and groups_df.isEmpty()
    )


def test_dominance_must_be_greater_than_one():
    with pytest.raises(ValueError, match="dominance"):
        SpellingConfig(dominance=1)
