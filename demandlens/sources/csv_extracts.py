"""Read, validate and parse extracts delivered as CSV files.

Spark's CSV reader is permissive: it pads short lines, tolerates stray quotes and accepts many
date and number formats. A silently repaired line would put incorrect values into a report, so
this module validates lines strictly and assigns a status to each one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.months import truncate_to_month
from demandlens.functions.numbers import finite_or_null
from demandlens.functions.text import decoded_path, empty_as_null
from demandlens.schemas import DEMAND_EXTRACTS, LEVELS, NUMERIC_COLUMNS
from demandlens.sources.workspace import materialize

# Field names in positional order, used instead of the names in a file's header.
FIELDS = tuple(name for name in DEMAND_EXTRACTS.names if name != "dataset")
LINE_STATUSES = ("header", "empty", "good", "quarantined")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"(?:NaN|-?[0-9]++(?:\.[0-9]++)?)?"
_NUMERIC_FIELDS_PATTERN = (
    rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN}){{{len(NUMERIC_COLUMNS) - 1}}}\z"
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files as numbered lines. Large files are still read in parallel splits."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    # Positions depend on how the files were split, so materialize them before using them twice.
    lines_df = materialize(lines_df, "csv-lines")
    num_lines = F.count("*")
    line_offset = (
        F.sum(num_lines).over(Window.partitionBy("file_path").orderBy("block"))
        - num_lines
    )
    blocks_df = lines_df.groupBy("file_path", "block").agg(
        (line_offset + 1 - F.min("position")).alias("shift")
    )
    return lines_df.join(blocks_df, ["file_path", "block"]).select(
        decoded_path(F.substring_index("file_path", "/", -1)).alias("file_name"),
        (F.col("position") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``fields``, its ``outcome`` and, if it is quarantined, the ``reason``."""
    text = F.col("line_text")
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    has_quotes = text.contains('"')
    fields = F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(text, ",")
    )
    # The explode stops the optimizer from inlining the split into every field check.
    split_df = lines_df.withColumn("fields", F.explode(F.array(fields)))

    date_text = _get_field("sales_date")
    is_valid_date = (
        date_text.rlike(_DATE_PATTERN) & date_text.try_cast("date").isNotNull()
    )
    numeric_text = F.array_join(
        F.slice("fields", FIELDS.index(NUMERIC_COLUMNS[0]) + 1, len(NUMERIC_COLUMNS)),
        ",",
    )
    is_data = (F.col("line_no") != 1) & (text != "")
    reason = (
        F.when(has_quotes & ~text.rlike(_CSV_LINE_PATTERN), "bad_quoting")
        .when(F.size("fields") != len(FIELDS), "wrong_field_count")
        .when(~is_valid_date, "bad_date")
        .when(~numeric_text.rlike(_NUMERIC_FIELDS_PATTERN), "bad_number")
    )
    outcome = (
        F.when(F.col("line_no") == 1, "header")
        .when(text == "", "empty")
        .when(F.col("reason").isNull(), "good")
        .otherwise("quarantined")
    )
    return split_df.withColumn("reason", F.when(is_data, reason)).withColumn(
        "outcome", outcome
    )


def parse_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Parse valid lines into the extract schema, with ``file_name`` in place of ``dataset``."""
    typed_df = validated_df.filter(F.col("outcome") == "good").select(
        "file_name",
        *(empty_as_null(_get_field(name)).alias(name) for name in LEVELS),
        truncate_to_month(_get_field("sales_date").try_cast("date")).alias("month"),
        *(_get_field(name).try_cast("double").alias(name) for name in NUMERIC_COLUMNS),
    )
    # A separate projection avoids parsing numbers twice and keeps the generated code short.
    return typed_df.withColumns(
        {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    )


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines, each with its first validation error."""
    quarantined_df = validated_df.filter(F.col("outcome") == "quarantined")
    return quarantined_df.select("file_name", "line_no", "line_text", "reason")


def _get_field(name: str) -> Column:
    return F.get("fields", FIELDS.index(name))


def _unquote(raw: Column) -> Column:
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)
