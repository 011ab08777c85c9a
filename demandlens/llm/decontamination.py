"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each *window* of a benchmark item is a set of positional shingles. A document span that contains
enough of them must contain one of the few that are rarest in the corpus, the window's *prefix*.
Only prefix shingles are joined to the documents. Each match determines a candidate alignment for
the window, which is verified against the actual words if it lies within the document's bounds.

Many items can share a window, for example through a common preamble. Each window therefore carries
only a digest of its item ids (``owners``), and the ids are joined to documents in the final step.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.rows import (
    join_doc_results,
    doc_key,
    null_as_empty,
    pack_rows,
    stash,
    unpack_rows,
    working_tables,
)
from demandlens.operators.joins import (
    lookup_join,
    measure,
    salted_join,
    materialize_lookup,
)

WINDOW_WORDS = 10

_SHINGLE_WORDS = 3
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = 100,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions), ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It
    matches wherever at least ``percent`` percent of its shingles appear at the expected offsets;
    100 requires an exact copy. The ids of matching items are listed as sorted strings.

    Null and empty texts have no words in either input. Duplicate items count once. An item with a
    null id still contributes to ``hit_words``, but is omitted from ``item_ids``.
    """
    _validate_parameters(window_words, percent)
    with working_tables(docs.sparkSession) as save_result:
        corpus = _tokenize_corpus(docs)
        item_windows = _benchmark_windows(benchmark, window_words)
        shingles = _window_shingles(item_windows)
        hits = stash(
            _hits_by_doc(_find_window_matches(corpus, shingles, window_words, percent)),
            "hits",
        )
        hits = hits.drop("owners").join(
            _items_by_doc(hits, item_windows, shingles).hint("merge"), "doc"
        )
        word_counts = corpus.select("doc", "n_words").distinct()
        results = save_result(
            word_counts.join(hits.hint("merge"), "doc", "left"), "contamination"
        )
    return unpack_rows(
        join_doc_results(docs, results),
        n_words=F.col("n_words"),
        hit_words=F.coalesce("hit_words", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("hit_words").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = 100,
) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, with their columns unchanged.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. No text is
    shuffled as long as the keys of the contaminated documents are small enough to broadcast.
    """
    _validate_parameters(window_words, percent)
    with working_tables(docs.sparkSession) as save_result:
        shingles = _window_shingles(_benchmark_windows(benchmark, window_words))
        matches = _find_window_matches(
            _tokenize_corpus(docs), shingles, window_words, percent
        )
        (contaminated,) = measure(
            save_result(matches.select("doc.*").distinct(), "contaminated")
        )
    rows = pack_rows(docs, doc_key()).select("row", "doc.*")
    join_keys = contaminated.table.columns
    return unpack_rows(
        lookup_join(rows, contaminated, join_keys, "left_anti", match_nulls=True)
    )


def _validate_parameters(window_words: int, percent: int) -> None:
    if window_words < 1 or not 0 < percent <= 100:
        raise ValueError("window_words must be at least 1, and percent from 1 to 100")


def _tokenize_corpus(docs: DataFrame) -> DataFrame:
    corpus = docs.select(doc_key(), _words("text").alias("words"))
    return stash(corpus.withColumn("n_words", F.size("words").cast("bigint")), "words")


def _find_window_matches(
    corpus: DataFrame, shingles: DataFrame, window_words: int, percent: int
) -> DataFrame:
    """Return ``doc``, ``owners`` and the ``first`` and ``last`` word positions of each match."""
    widths = [width for (width,) in shingles.select("width").distinct().collect()]
    doc_shingles = _corpus_shingles(corpus, widths or [1], window_words)

    prefixes = stash(
        _select_prefix_shingles(shingles, doc_shingles, percent), "prefixes"
    )
    prefix_hashes, prefixes = measure(prefixes.select("shingle").distinct(), prefixes)
    # The distinct hashes can still be broadcast when the full prefix table is too large.
    doc_shingles = lookup_join(doc_shingles, prefix_hashes, ["shingle"], "left_semi")
    return _verified(lookup_join(doc_shingles, prefixes, ["shingle"]))


def _words(text_col: str) -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        null_as_empty(text_col), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _hash_shingle(words_col: str, start: Column, width: int) -> Column:
    """Hash ``width`` words from ``start``, or fewer if the array ends first."""
    return F.xxhash64(*(F.get(words_col, start + offset) for offset in range(width)))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``(item_id, window)`` pairs of the benchmark."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _window_shingles(item_windows: DataFrame) -> DataFrame:
    """Explode each distinct window into shingles with an ``offset`` and 128-bit ``owners`` digest."""
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "item_id"))) for seed in range(2)
    )
    shingles = (
        item_windows.groupBy("window")
        .agg(F.concat_ws(":", *digest_parts).alias("owners"))
        .withColumn("width", F.least(F.size("window"), F.lit(_SHINGLE_WORDS)))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
        )
        .withColumn("shingle", _hash_shingle("window", F.col("offset"), _SHINGLE_WORDS))
    )
    return stash(shingles, "benchmark-shingles")


def _corpus_shingles(
    corpus: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return every corpus shingle with the surrounding words that a window could cover."""
    position = F.col("position")
    shingles = [_hash_shingle("words", position, width) for width in widths]
    context_start = F.greatest(position - window_words + 1, F.lit(0))
    return corpus.select("*", F.posexplode("words").alias("position", "word")).select(
        "doc",
        "n_words",
        "position",
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        (F.explode(F.array(*shingles)) if len(shingles) > 1 else shingles[0]).alias(
            "shingle"
        ),
    )


def _select_prefix_shingles(
    shingles: DataFrame, doc_shingles: DataFrame, percent: int
) -> DataFrame:
    """Select each window's rarest shingles: one more than the number of allowed mismatches."""
    (benchmark_hashes,) = measure(shingles.select("shingle").distinct())
    occurrences = lookup_join(
        doc_shingles.select("shingle"), benchmark_hashes, ["shingle"], "left_semi"
    )
    with_counts = salted_join(
        shingles, occurrences.groupBy("shingle").count(), ["shingle"], "left"
    )
    n_shingles = F.size("window") - F.col("width") + 1
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = with_counts.withColumns(
        {
            "needed": F.ceil(n_shingles * percent / 100),
            "rank": F.row_number().over(by_rarity),
        }
    )
    return ranked.filter(F.col("rank") <= n_shingles - F.col("needed") + 1).drop(
        "count", "rank"
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window lies within the document and has enough matching shingles."""
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )

    def shingle_matches(index: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - F.col("context_start") + index, F.col("width")
        )
        return doc_shingle == F.slice("window", index, F.col("width"))

    n_matches = F.size(
        F.filter(F.sequence(F.lit(1), length - F.col("width") + 1), shingle_matches)
    )
    span = start.alias("first"), (start + length - 1).alias("last")
    # A filter would be pushed into the join and disable codegen for the corpus shingle scan.
    matched_span = F.when(n_matches >= F.col("needed"), F.array(F.struct(*span)))
    return candidates.filter(in_bounds).select("doc", "owners", F.inline(matched_span))


def _hits_by_doc(matches: DataFrame) -> DataFrame:
    hits = matches.withColumn("word", F.explode(F.sequence("first", "last"))).groupBy(
        "doc"
    )
    positions = F.sort_array(F.collect_set("word"))
    return hits.agg(
        positions.alias("hit_words"), F.collect_set("owners").alias("owners")
    )


def _items_by_doc(
    hits: DataFrame, item_windows: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Collect ``item_ids`` per matched document, using one representative window per digest."""
    representatives = (
        shingles.filter("offset = 0")
        .groupBy("owners")
        .agg(F.min("window").alias("window"))
    )
    item_lookup = lookup_join(
        item_windows, materialize_lookup(representatives, "examples"), ["window"]
    )
    item_lookup = materialize_lookup(item_lookup.select("owners", "item_id"), "owners")
    items = lookup_join(
        hits.select("doc", F.explode("owners").alias("owners")), item_lookup, ["owners"]
    )
    return items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
