"""Build a training sequence from raw documents: filter, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous
stage. The ``sf_dir`` directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet
tables. Every stage accepts null and duplicate ids, null sources, extra columns and empty input,
and never truncates its input text. The first stage drops null and empty texts; the next three do
not filter them out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.decontamination import drop_contaminated
from demandlens.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    training_order,
)
from demandlens.llm.near_duplicates import drop_near_duplicates
from demandlens.llm.quality import fit_log_ratios, score_quality
from demandlens.llm.queries import read_table
from demandlens.llm.repeats import remove_repeats, remove_byte_ranges
from demandlens.llm.rows import select_labelled_docs, pack_rows, unpack_rows
from demandlens.sources.workspace import new_shared_path, scratch_space

# Remove repeated passages of more than 50 words even if they are shorter than 400 bytes.
PASSAGE_WORDS = 51


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    trusted_docs = select_labelled_docs(
        docs, read_table(spark, sf_dir, "labels").filter("quality = 1")
    )
    return unpack_rows(
        score_quality(
            pack_rows(docs, "text"), fit_log_ratios(trusted_docs, docs)
        ).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and drop documents left blank as a result."""
    has_removals = F.size("removed") > 0
    rows = remove_repeats(pack_rows(docs, "doc_id", "text"), min_words=PASSAGE_WORDS)
    rows = rows.withColumn("text", remove_byte_ranges(F.col("text"), F.col("removed")))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("row.n_chars"))
        updated_row = updated_row.withField("n_chars", n_chars)
    return unpack_rows(
        rows.filter(~has_removals | F.col("text").rlike(r"\S")).withColumn(
            "row", updated_row
        )
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any n-gram of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training sequence: one row per document and ``epoch``, ordered by ``position``."""
    return training_order(plan_curriculum(docs, assign_schedules_round_robin(docs)))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage_path = new_shared_path(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
