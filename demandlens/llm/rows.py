"""Helpers for preserving input columns through an operator and managing its intermediate tables."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.joins import (
    hot_key_salt_buckets,
    lookup_join,
    measure,
    salted_join,
)
from demandlens.sources.workspace import materialize, scratch_space

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_users, _cleanup_lock = Counter(), Lock()

# Keys with at most this many rows are too small to cause skew, whatever their share of the data.
_SKEW_THRESHOLD_ROWS = 1000


def null_as_empty(text_col: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text_col, F.lit(""))


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(null_as_empty(text_col), F.lit(r"\S+"))


def doc_key() -> Column:
    """Build the join key ``doc`` from the document id and 60 bits of the text's SHA-256.

    The key is null-safe, distinguishes texts that share an id, and avoids skew on duplicate texts.
    """
    version = F.conv(
        F.substring(F.sha2(null_as_empty("text"), 256), 1, 15), 16, 10
    ).cast("bigint")
    return F.struct("doc_id", version.alias("version")).alias("doc")


def pack_rows(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest the input columns in the struct ``row`` to avoid name clashes with working columns."""
    return rows.select(F.struct("*").alias("row"), *working_cols)


def content_hash() -> Column:
    """Hash a packed row for use as a deterministic tiebreaker."""
    return F.xxhash64(F.col("row").cast("string"))


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append ``results``, replacing columns of the same name."""
    input_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # In a single select, a result could resolve to an input column instead of a working column.
    computed_df = packed_df.select(
        "row", *(expr.alias(f"_{name}") for name, expr in results.items())
    )
    input_cols = (F.col("row").getField(name) for name in input_names)
    return computed_df.select(*input_cols, *computed_df.columns[1:]).toDF(
        *input_names, *results
    )


def join_doc_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Pack the documents and left join their results, which have at most one row per ``doc``."""
    return pack_rows(docs_df, doc_key()).join(results_df.hint("merge"), "doc", "left")


def select_labelled_docs(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` of documents whose id appears in ``labels_df``."""
    ids_df = labels_df.select(F.col("doc_id").cast(docs_df.schema["doc_id"].dataType))
    (ids_df,) = measure(ids_df)
    return lookup_join(
        docs_df.select("doc_id", "text"), ids_df, ["doc_id"], "left_semi", docs_df
    )


def stash(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread that needs it has finished."""
    with _cleanup_lock:
        if (
            acquired := spark in _cleanup_users
            or spark.conf.get(_CLEANUP_SETTING) != "true"
        ):
            spark.conf.set(_CLEANUP_SETTING, "true")
            _cleanup_users[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            if acquired:
                _cleanup_users[spark] -= 1
                if not _cleanup_users[spark]:
                    del _cleanup_users[spark]
                    spark.conf.set(_CLEANUP_SETTING, "false")


@contextmanager
def working_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the block's intermediate tables on exit, except those saved via the yielded function."""
    save_result = partial(copy_context().run, stash)
    with scratch_space(spark):
        yield save_result


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, at_least: int = 1
) -> DataFrame:
    """Add each group's aggregates and row count, ``members``, to its rows.

    Groups with fewer than ``at_least`` rows are dropped. The aggregates are joined back with hot
    keys salted, so no group has to fit in one task and nothing is broadcast.
    """
    totals_df = rows.groupBy(*keys).agg(F.count("*").alias("members"), *aggregates)
    totals_df = stash(totals_df.filter(F.col("members") >= at_least), "totals")
    is_balanced = totals_df.filter(F.col("members") > _SKEW_THRESHOLD_ROWS).isEmpty()
    salt_buckets = (
        1 if is_balanced else hot_key_salt_buckets(totals_df, keys, F.col("members"))
    )
    return salted_join(rows, totals_df, keys, lanes=salt_buckets)
