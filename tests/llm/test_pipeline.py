"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)

CLEAN_DOCS = {n: generate_text(n, 200, 300) for n in range(20)}
PASSAGE = generate_text(50, 120, 300)
ITEM = generate_text(51, 30, 300)
DIRTY_DOCS = {
    20: generate_text(20, 200, 300).replace(" ", " | "),
    21: None,
    22: CLEAN_DOCS[0],
    23: replace_random_words(CLEAN_DOCS[1], 1, 2),
    24: f"{generate_text(24, 200, 300)} é{PASSAGE}",
    25: f"{generate_text(25, 200, 300)} ©{PASSAGE}",
    26: PASSAGE,
    27: f"{generate_text(27, 200, 300)} {ITEM}",
}
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, generate_text(3, 100_000, 300)),
    (4, CLEAN_DOCS[4]),
    (4, CLEAN_DOCS[4]),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = spark.createDataFrame(
        [(n, 1) for n in CLEAN_DOCS], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_dirty_data(spark, folder):
    rows = [
        *CLEAN_DOCS.items(),
        *DIRTY_DOCS.items(),
        (2, CLEAN_DOCS[2]),
        (None, generate_text(28, 200, 300)),
    ]
    docs = documents(spark, rows).withColumns(
        {
            "source": F.when(F.col("doc_id") < 8, "web"),
            "n_chars": F.length("text").cast("bigint"),
            **dict.fromkeys(["kept", "removed", "contaminated"], F.lit("mine")),
        }
    )
    input_dtypes = docs.dtypes
    ids = {doc_id for doc_id, _ in rows}
    dropped_ids = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        existing_checkpoints = set(checkpoint_dir.iterdir())
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) <= 1
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_dtypes
        output_rows = docs.collect()
        dropped_ids.append(ids - (ids := {row.doc_id for row in output_rows}))
    assert dropped_ids == [{20, 21}, {22, 23}, {26}, {27}] and len(output_rows) == len(
        ids
    )
    trimmed_docs = {n: f"{generate_text(n, 200, 300)} " for n in (24, 25)}
    assert {
        row.doc_id: row.text for row in output_rows
    } == CLEAN_DOCS | trimmed_docs | {None: generate_text(28, 200, 300)}
    assert all(
        row.n_chars == len(row.text) and row.kept == "mine" for row in output_rows
    )

    mixed = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, folder).collect()
    assert [row.position for row in mixed] == sorted(row.position for row in mixed)
    assert [
        [row.source for row in mixed].count(source) for source in ("web", None)
    ] == [16, 7]
    assert_conflicting_columns_preserved(mixed, "size")


def test_removes_repeated_passages_of_at_least_51_words_even_if_words_are_short(
    spark, folder
):
    at_threshold = generate_text(1, 51, 9)
    below_threshold = generate_text(2, 50, 9)
    docs = documents(
        spark, [(n, f"a{n} {at_threshold} b{n} {below_threshold}") for n in range(2)]
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs, folder)[
        "doc_id", "text"
    ]
    assert dict(trimmed_df.collect()) == {
        n: f"a{n}  b{n} {below_threshold}" for n in range(2)
    }


def test_empty_corpus_returns_no_rows(spark, folder):
    empty_df = documents(spark, []).withColumn("source", F.lit("web"))
    empty_df.write.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, folder).select("doc_id", "position").collect() == []
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 4, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("repeated_passages", [1, 2, 3]),
        ("decontamination", [1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(
    spark_without_broadcasts, folder, name, kept
):
    spark = spark_without_broadcasts
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, documents(spark, EDGE_CASE_ROWS), folder
    ).collect()
    assert sorted(row.doc_id for row in result) == kept
    assert all(row.text == dict(EDGE_CASE_ROWS)[row.doc_id] for row in result)
    assert_conflicting_columns_preserved(result)


def test_mixing_handles_edge_case_rows(spark_without_broadcasts, folder):
    docs = documents(spark_without_broadcasts, EDGE_CASE_ROWS).withColumn(
        "source", F.lit("web")
    )
    mixed = corpus_pipeline.mix_sources(
        spark_without_broadcasts, docs, folder
    ).collect()
    assert sorted(row.doc_id for row in mixed if row.text) == [3, 4, 4]
    assert_conflicting_columns_preserved(mixed, "size")
