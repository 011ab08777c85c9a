"""Detect licences by the SHA-256 digest of their canonical text.

The canonical form follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list numbers, copyright lines and equivalent spellings. Any other change to the
text changes the digest, so a modified licence never matches the original.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.known_licenses import iter_license_variants
from demandlens.llm.rows import (
    join_doc_results,
    doc_key,
    null_as_empty,
    stash,
    unpack_rows,
)
from demandlens.operators.joins import lookup_join, measure

# Ordered from least to most restrictive. Custom categories rank as more restrictive than all these.
CATEGORIES = ("permissive", "copyleft", "non-commercial", "proprietary")
UNCLASSIFIED = "unclassified"

# Maps variant spellings and word stems to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"\n[ \t#*/;!%<>-]*+"

# Keywords that mark where the holder's name ends and licence terms begin in a copyright line.
_LICENSE_TERMS_PATTERN = "|".join(
    """available commercial confidential distributed do licen[cs]ed? may must no non not only
    permission prohibited proprietary redistribution released spdx this use""".split()
)
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[])|©|\(c\)[ \t]*+\d{4})"
    rf"[^\n]*?(?=[ \t(](?:{_LICENSE_TERMS_PATTERN})\b|\n|\z)(?:(?:\r?{_LINE_PREFIX_PATTERN})++all rights reserved)?"
)

# A source file's header comment, after an optional shebang line.
_HEADER_COMMENT_PATTERN = (
    r"(?s)\A(?:#![^\n]*+)?\s*+"
    r"(/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|(?:[ \t]*+(?:#|//|--|;)[^\n]*+\n?)++)"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}[.)]|\(?[a-z\d]\))(?=[ \t]+\S)"

# Markers such as "(b)" or "(iv)" also occur mid-sentence, and may start a line after wrapping.
_CLAUSE_NUMBER_PATTERN = r"\((?<=\s\()(?:[a-z\d]|[ivx]{2,4})\)"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with columns ``license``, ``category`` and ``text``."""
    columns = dict(zip(("license", "category", "text"), zip(*iter_license_variants())))
    return spark.createDataFrame(pa.table(columns))


def read_catalogue(
    spark: SparkSession, directory: str, categories: Mapping[str, str]
) -> DataFrame:
    """Read a catalogue from SPDX-style UTF-8 files named ``<license>`` or ``<license>.txt``.

    Licences missing from ``categories`` are ``unclassified``, which ranks as most restrictive.
    """
    license_name = F.regexp_extract("path", r"([^/]+?)(?:\.txt)?$", 1)
    category_map = F.create_map(
        *(F.lit(item) for pair in categories.items() for item in pair)
    )
    category = F.coalesce(
        category_map.cast("map<string, string>")[license_name], F.lit(UNCLASSIFIED)
    )
    files = spark.read.format("binaryFile").load(directory)
    catalogue = files.select(license_name, category, F.col("content").cast("string"))
    return catalogue.toDF("license", "category", "text")


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``canonical_sha256``, ``is_license``, ``licenses`` and the most restrictive ``category``.

    ``is_license`` is true if the full text matches a catalogue entry. Each complete paragraph, line
    and source header comment is also looked up to detect embedded notices. ``licenses`` is the
    sorted list of full-text matches, or of all segment matches if there are none. ``category`` is
    null if nothing matches. Null, empty and copyright-only texts hash as the empty string and never
    match, whether in ``docs`` or in ``catalogue``.
    """
    canonical_text = _remove_newlines(_canonicalize_lines("text"))
    license_digests = catalogue.select(
        "license", "category", F.sha2(canonical_text, 256).alias("digest")
    )
    license_digests = license_digests.filter(
        F.col("digest") != F.sha2(F.lit(""), 256)
    ).dropna(subset="license")
    (license_digests,) = measure(stash(license_digests.distinct(), "license-digests"))

    lines = F.col("lines")
    comment = F.when(
        F.col("comment") != "", _remove_newlines(_canonicalize_lines("comment"))
    ).otherwise("")
    paragraphs = F.transform(F.split(lines, "\n\n"), _remove_newlines)
    segments = F.concat(paragraphs, F.split(lines, "\n"), F.array("comment"))
    candidates = F.array_distinct(
        F.array_prepend(F.array_remove(segments, ""), _remove_newlines(lines))
    )
    doc_digests = (
        docs.select(doc_key(), "text")
        .withColumn("comment", F.regexp_extract("text", _HEADER_COMMENT_PATTERN, 1))
        .select(
            "doc", _canonicalize_lines("text").alias("lines"), comment.alias("comment")
        )
        .select("doc", F.posexplode(candidates).alias("number", "unit"))
        .select(
            "doc",
            (F.col("number") == 0).alias("whole"),
            F.sha2("unit", 256).alias("digest"),
        )
    )
    is_full_text = F.col("whole")
    is_match = F.col("license").isNotNull()
    permissiveness = F.array_position(
        F.lit(list(reversed(CATEGORIES))), F.col("category")
    )
    results = (
        lookup_join(doc_digests, license_digests, ["digest"], "left")
        .filter(is_full_text | is_match)
        .groupBy("doc")
    )
    category_sort_key = F.struct(permissiveness, "category")
    is_license = F.bool_or(is_full_text & is_match)

    def aggregate_matches(condition: Column) -> Column:
        licenses = F.sort_array(F.collect_set(F.when(condition, F.col("license"))))
        category = F.min(F.when(condition & (permissiveness >= 0), category_sort_key))[
            "category"
        ]
        return F.struct(licenses.alias("licenses"), category.alias("category"))

    results = results.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
        is_license.alias("is_license"),
        F.when(is_license, aggregate_matches(is_full_text))
        .otherwise(aggregate_matches(is_match))
        .alias("verdict"),
    ).select("doc", "canonical_sha256", "is_license", "verdict.*")
    return unpack_rows(
        join_doc_results(docs, results),
        **{name: F.col(name) for name in results.columns[1:]},
    )


def _canonicalize_lines(text: str) -> Column:
    """Normalise text to its canonical spelling, keeping only letters, digits and newlines."""
    text = F.lower(F.concat(F.lit("\n"), null_as_empty(text)))
    text = F.regexp_replace(
        text,
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "\n",
    )
    text = F.regexp_replace(text, _CLAUSE_NUMBER_PATTERN, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(
        F.replace(text, F.lit(" ")), r"[^\p{javaLetterOrDigit}\n]+", ""
    )
    return F.regexp_replace(text, r"copyright(\n?)owner", "copyright$1holder")


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))
