"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = tuple(
    "row doc content size key words first _lane _key _join a.b".split()
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with tokens unique to the seed."""
    rng, words = random.Random(seed), text.split(" ")
    for i, position in enumerate(rng.sample(range(len(words)), num_edits)):
        words[position] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame that also includes all ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return with_conflicting_columns(df.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list, *overwritten: str) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def assert_matches_duckdb(rows: list, query: str, data_dir: str) -> None:
    """Assert that the rows match DuckDB's result for the query over the tables in ``data_dir``."""
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "embeddings"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(query)
    assert list(rows[0].asDict()) == expected.columns
    assert Counter(rows) == Counter(expected.fetchall())
