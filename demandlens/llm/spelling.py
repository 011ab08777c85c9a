"""Map rare spelling variants to their frequent canonical forms using frequency-vector tries.

Two words are *neighbours* if they differ by one inserted, deleted or substituted code point. The
letter groups of ``letter_trie`` are divided into three *parts*. An edit affects at most two groups,
so neighbours have equal counts for every group in at least one part.

1. Build one trie per part, with that part's groups as its top levels. These levels must match
   exactly, so each subtree below them can be searched by an independent task.
2. Split subtrees that are too large for one task by edit position, until they all fit.
3. Search each subtree depth-first and verify the candidates at the leaves. A pair may occur in
   several subtrees, but exactly one of them emits it.
"""

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.letter_trie import NUM_LETTER_GROUPS, LetterTrie
from demandlens.llm.rows import stash, working_tables
from demandlens.operators.joins import (
    hot_key_salt_buckets,
    lookup_join,
    measure,
    salted_join,
)
from demandlens.operators.sizes import shuffle_partitions

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_NUM_PARTS = 3

# Maps the parts of an edit's removed and added letters to the first part it does not affect.
_UNEDITED_PART_LOOKUP = np.array([[1, 2, 1], [2, 0, 0], [1, 0, 0]])


@dataclass(frozen=True)
class SpellingConfig:
    """Vocabulary filters and the minimum frequency ratio of a canonical form to its variant.

    ``task_letters`` limits memory use per task and does not affect the results.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: float = 10
    task_letters: int = 500_000

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError("min_length must be at least 1, and dominance above 1")


def word_occurrences(
    docs_df: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of letters, with A to Z lowercased.

    ``letters`` is the body of a regex character class. Texts are never truncated. Null or empty
    texts produce no rows, the input is not deduplicated, and other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs_df.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Count the values of ``word`` and map each eligible word to its canonical spelling.

    Each row has the ``word``, its count ``n`` and its number of neighbours, ``n_near``. ``form``
    is the most frequent neighbour, with ties going to the first in code-point order, provided that
    its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is
    the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are excluded, other columns are ignored, and empty input gives an
    empty result. Words may be of any length and in any script.
    """
    with working_tables(occurrences_df.sparkSession) as save_result:
        vocab_df = _build_vocabulary(occurrences_df, config)
        words_df = stash(
            _with_canonical_forms(vocab_df, _find_pairs(vocab_df, config), config),
            "forms",
        )
        with_roots_df = words_df.join(_roots(words_df).hint("merge"), "word", "left")
        root = F.coalesce("root", "word").alias("root")
        return save_result(
            with_roots_df.select("word", "form", root, "n", "n_near", "form_n"),
            "spellings",
        )


def find_similar_word_pairs(
    occurrences_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
    with working_tables(occurrences_df.sparkSession) as save_result:
        return save_result(
            _find_pairs(_build_vocabulary(occurrences_df, config), config), "near-words"
        )


def _build_vocabulary(occurrences_df: DataFrame, config: SpellingConfig) -> DataFrame:
    long_words_df = occurrences_df.filter(F.length("word") >= config.min_length)
    counts_df = long_words_df.groupBy("word").agg(F.count("*").alias("n"))
    return stash(counts_df.filter(F.col("n") >= config.min_count), "vocabulary")


def _find_pairs(vocab_df: DataFrame, config: SpellingConfig) -> DataFrame:
    subtrees_df = _split_oversized_subtrees(
        _assign_subtrees(vocab_df), config.task_letters
    )
    total_letters = subtrees_df.agg(F.sum(F.length("word"))).first()[0] or 0
    num_tasks = max(
        2 * total_letters // config.task_letters,
        2 * shuffle_partitions(subtrees_df.sparkSession),
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _find_pairs_in_bucket(bucket)

    bucketed_df = subtrees_df.withColumn(
        "bucket", F.pmod("subtree", num_tasks // _NUM_PARTS + 1)
    )
    schema = "word string, n bigint, other string, other_n bigint"
    return bucketed_df.groupBy("part", "bucket").applyInArrow(search_bucket, schema)


def _assign_subtrees(vocab_df: DataFrame) -> DataFrame:
    """Emit each word once per ``part``, keyed by a hash of its path through that part's levels."""
    groups = F.sort_array(
        F.transform(
            F.split("word", ""), lambda letter: F.ascii(letter) % NUM_LETTER_GROUPS
        )
    )
    parts_df = vocab_df.withColumn("groups", groups).withColumn(
        "part", F.explode(F.lit(list(range(_NUM_PARTS))))
    )
    path = F.filter("groups", lambda group: group % _NUM_PARTS == F.col("part"))
    null_split_cols = (
        F.lit(None).cast("int").alias(name) for name in ("size", "first", "end")
    )
    subtree = F.xxhash64("part", path).alias("subtree")
    return stash(
        parts_df.select("word", "n", "part", subtree, *null_split_cols), "subtrees"
    )


def _split_oversized_subtrees(subtrees_df: DataFrame, limit: int) -> DataFrame:
    """Split subtrees until each has at most ``limit`` letters or covers a single edit position."""
    finished_dfs = []
    while True:
        splittable_df = subtrees_df.filter(
            F.isnull("size") | (F.col("end") - F.col("first") > 1)
        )
        sizes_df = splittable_df.groupBy("subtree").agg(
            F.sum(F.length("word")).alias("letters")
        )
        oversized_df = stash(
            sizes_df.filter(F.col("letters") > limit).select("subtree"), "crowded"
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, subtrees_df)
        (oversized_df,) = measure(oversized_df)
        finished_dfs.append(
            lookup_join(subtrees_df, oversized_df, ["subtree"], "left_anti")
        )
        subtrees_df = stash(
            _bisect_subtrees(
                lookup_join(subtrees_df, oversized_df, ["subtree"], "left_semi")
            ),
            "subtrees",
        )


def _bisect_subtrees(subtrees_df: DataFrame) -> DataFrame:
    """Split each subtree at the midpoint of its range of edit positions.

    A split subtree covers the pairs whose shorter word has ``size`` letters and whose first
    mismatch is at a position in ``[first, end)``. Its words are identical outside that range.
    """

    def make_range(start: Column, end: Column) -> Column:
        return F.struct(start.alias("first"), end.alias("end"))

    length, size = F.length("word"), F.col("size")
    sizes = F.when(size.isNull(), F.array(length, length - 1)).otherwise(F.array(size))
    start = F.zeroifnull("first")
    end = F.coalesce("end", size + 1)
    mid = F.shiftright(start + end, 1)
    halves = F.inline(F.array(make_range(start, mid), make_range(mid, end)))
    sized_df = subtrees_df.withColumn("size", F.explode(sizes)).filter(size > 0)
    common_affixes = F.left("word", F.col("first")), F.right(
        "word", size - F.col("end")
    )
    return sized_df.select("word", "n", "part", "subtree", "size", halves).withColumn(
        "subtree", F.xxhash64("subtree", "size", "first", "end", *common_affixes)
    )


def _find_pairs_in_bucket(bucket: pa.Table) -> pa.Table:
    """Find the neighbour pairs in a bucket of subtrees, excluding those another subtree emits."""
    part = bucket["part"][0].as_py()
    lower_levels = [
        group for group in range(NUM_LETTER_GROUPS) if group % _NUM_PARTS != part
    ]
    trie = LetterTrie(
        bucket["word"].to_pylist(), bucket["subtree"].to_numpy(), lower_levels
    )
    lengths = pc.utf8_length(bucket["word"])
    is_shorter = pc.equal(bucket["size"], lengths).fill_null(True).to_numpy()
    range_ends = pc.coalesce(bucket["end"], pc.add(lengths, 1)).to_numpy()

    pair_indices = [np.zeros((2, 0), np.int64)]
    for edits in trie.near_words():
        in_this_trie = (
            _UNEDITED_PART_LOOKUP[edits.lost % _NUM_PARTS, edits.gained % _NUM_PARTS]
            == part
        )
        in_this_split = is_shorter[edits.shorter] & (
            edits.position < range_ends[edits.shorter]
        )
        pair_indices.append(
            np.stack([edits.shorter, edits.longer])[:, in_this_trie & in_this_split]
        )
    words, others = (
        bucket.select(["word", "n"]).take(indices)
        for indices in np.hstack(pair_indices)
    )
    return pa.table(
        [*words.columns, *others.columns], ["word", "n", "other", "other_n"]
    )


def _with_canonical_forms(
    vocab_df: DataFrame, pairs_df: DataFrame, config: SpellingConfig
) -> DataFrame:
    def make_edge(word_col: str, other_col: str, other_count_col: str) -> Column:
        candidate = F.struct(
            (-F.col(other_count_col)).alias("rarity"), F.col(other_col).alias("form")
        )
        return F.struct(F.col(word_col).alias("word"), candidate.alias("rival"))

    directed_edges = F.array(
        make_edge("word", "other", "other_n"), make_edge("other", "word", "n")
    )
    neighbours = pairs_df.select(F.inline(directed_edges)).groupBy("word")
    neighbours = neighbours.agg(
        F.count("*").alias("n_near"), F.min("rival").alias("best")
    )
    form_n = -F.col("best.rarity")
    is_dominant = form_n >= config.dominance * F.col("n")
    return vocab_df.join(neighbours.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(is_dominant, F.col("best.form")).alias("form"),
        F.when(is_dominant, form_n).alias("form_n"),
    )


def _roots(words_df: DataFrame) -> DataFrame:
    """Resolve ``root`` for words with a form by pointer jumping, doubling the depth each pass."""
    edges_df = words_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        salt_buckets = hot_key_salt_buckets(edges_df, ["root"])
        next_hop_df = salted_join(
            edges_df, edges_df.toDF("root", "further"), ["root"], "left", salt_buckets
        )
        next_hop_df = stash(next_hop_df, "roots")
        if next_hop_df.filter(F.col("further").isNotNull()).isEmpty():
            return edges_df
        edges_df = next_hop_df.select(
            "word", F.coalesce("further", "root").alias("root")
        )
