"""Queries that apply each corpus operator to a folder of tables. Each takes ``(spark, folder)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.chat import render_perspectives
from demandlens.llm.decontamination import find_contamination
from demandlens.llm.inner_products import quantize, top_inner_products
from demandlens.llm.licenses import known_licenses, scan_licenses
from demandlens.llm.main_text import extract_main_text
from demandlens.llm.mixing import plan_curriculum, assign_schedules_round_robin
from demandlens.llm.near_duplicates import near_duplicate_groups
from demandlens.llm.quality import fit_log_ratios, score_quality
from demandlens.llm.repeats import remove_repeats
from demandlens.llm.rows import select_labelled_docs, null_as_empty, word_count
from demandlens.llm.toxicity import fit_toxicity, score_toxicity
from demandlens.llm.warc import build_page_index, read_records, write_pages
from demandlens.sources.workspace import new_shared_path

# The pages table has no fetch timestamp.
_DEFAULT_TIMESTAMP = "1970-01-01T00:00:00Z"

# Report repeated passages of over 50 words even if they are shorter than 400 bytes.
_PASSAGE_WORDS = 51

# Longer conversations would exceed any model's context window, so they are split into parts.
_TURNS_PER_PART = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per participant."""
    turns = read_table(spark, folder, "conversations")
    return render_perspectives(turns, turns_per_part=_TURNS_PER_PART)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, excluding the 20% ``held_out`` split from training.

    Labels provide the positive (toxic) examples and the class prior. No text is used as a labelled
    negative example.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0)
    )
    labels = labels.filter(~held_out)
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0
    model = fit_toxicity(
        select_labelled_docs(docs, labels.filter("toxic = 1")),
        docs.filter(~held_out),
        prior,
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and filter flags, with documents labelled good as the trusted set."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = select_labelled_docs(
        docs, read_table(spark, folder, "labels").filter("quality = 1")
    )
    return score_quality(docs, fit_log_ratios(trusted, docs)).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's allocation and positions in the curriculum, ordered by first use."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_curriculum(
        doc_sizes, assign_schedules_round_robin(docs), size=F.col("size")
    )
    mix = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "source", "doc_id")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs, known_licenses(spark)).drop("text")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC with revisit records for duplicate payloads, then read and index them."""
    archive_path = new_shared_path(spark, "archives")
    write_pages(read_table(spark, folder, "pages"), archive_path, _DEFAULT_TIMESTAMP)
    return build_page_index(read_records(spark, archive_path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group ID."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return per-document counts and a digest of the remainder.

    ``n_repeated_words`` counts the words in repeated runs of over 50 words, regardless of byte
    length. ``has_repeat`` is true if either rule finds a repeat.
    """
    docs = read_table(spark, folder, "documents")
    n_bytes = F.octet_length(null_as_empty("text")).cast("bigint")
    n_repeated_words = F.aggregate(
        "repeated_words", F.lit(0), lambda acc, run: acc + run.end - run.first
    )
    return remove_repeats(docs, min_words=_PASSAGE_WORDS, remove_words=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_repeated_words.cast("bigint").alias("n_repeated_words"),
        (F.size("removed") + F.size("repeated_words") > 0).alias("has_repeat"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th embedding.

    Components are quantized to integer multiples of 1/64, which makes scores and ties exact.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("embedding"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors)
