"""Read schemas and timestamp ranges from Parquet footers without scanning any rows.

Spark fills a column that is missing from a file with nulls, and schema merging also hides the gap,
so every footer is read. For large tables the executors do this in one pass, and only the distinct
schemas are collected to the driver.
"""

import json
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandlens.parallel import run_in_parallel
from demandlens.schemas import PARTITION_COLUMN_TYPE
from demandlens.sources.files import Location

# Footers read per task. Up to this many are read on the driver, which is faster than launching one.
FILES_PER_TASK = 128

_URI_PATTERN = r"([\w+.-]+):(?://([^/]*))?(/.*)"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MICROSECONDS_PER_UNIT = {"milliseconds": 1000, "microseconds": 1}

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"

# Pickle this module's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each timestamp column of a file to a single (min, max) pair in microseconds, or to an empty
# list if all values are null. Columns without min/max statistics are omitted.
TimeRanges = dict[str, list[tuple[int, int]]]

# Takes a file's path and footer and returns a JSON-serializable summary.
_FooterSummarizer = Callable[[str, pq.FileMetaData], object]


class FileSchemaGroup(NamedTuple):
    """A group of files with the same column types. ``types`` is None for non-Parquet files."""

    types: dict[str, str] | None
    files: int
    rows: int
    first_file: str


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[FileSchemaGroup]:
    """Group the files by schema and return the groups sorted by their first file.

    Executors open files through Arrow. If only Spark has the connector or the credentials for
    a file system, the driver falls back to reading the footers through Spark's connector.
    """

    def aggregate_by_schema(footers: DataFrame) -> DataFrame:
        return footers.groupBy("summary").agg(
            F.count("*"), F.sum("rows"), F.min("file")
        )

    if not (
        results := _scan_footers_on_executors(
            spark, files, _column_types, aggregate_by_schema
        )
    ):
        row_counts = defaultdict(dict)
        for file, types, num_rows in _through_hadoop(spark, files, _column_types):
            row_counts[types][file] = num_rows
        results = [
            (types, len(by_file), sum(by_file.values()), min(by_file))
            for types, by_file in row_counts.items()
        ]
    groups = (FileSchemaGroup(json.loads(types), *stats) for types, *stats in results)
    return sorted(groups, key=lambda group: group.first_file)


def find_time_ranges(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, TimeRanges]:
    """Return the min/max of each ``timestamp_ntz`` column, collecting only a few values per file."""
    results = _scan_footers_on_executors(spark, files, _time_ranges) or _through_hadoop(
        spark, files, _time_ranges
    )
    return {file: json.loads(ranges) or {} for file, ranges, _ in results}


def _scan_footers_on_executors(
    spark: SparkSession,
    files: Sequence[str],
    summary: _FooterSummarizer,
    reduce: Callable[[DataFrame], DataFrame] = lambda footers: footers,
) -> list[tuple] | None:
    """Return the reduced summaries, or None if there are too few files or any Arrow read fails."""
    if len(files) <= FILES_PER_TASK:
        return None
    files_df = spark.createDataFrame(pa.table({"file": files}))
    footers = files_df.repartition(len(files) // FILES_PER_TASK + 1).mapInArrow(
        partial(_read_footers, summary), "file string, summary string, rows bigint"
    )
    results = reduce(footers).collect()
    return results if all(row.summary for row in results) else None


def _through_hadoop(
    spark: SparkSession, files: Sequence[str], summary: _FooterSummarizer
) -> list[tuple]:
    def open_footer(file: str) -> pa.NativeFile:
        location = Location(spark, file)
        trailer = location.read_tail(8)
        footer_length = (
            int.from_bytes(trailer[:4], "little")
            if trailer.endswith(_PARQUET_MAGIC)
            else 0
        )
        return pa.BufferReader(_PARQUET_MAGIC + location.read_tail(footer_length + 8))

    tasks = (
        partial(_summarize_file, summary, file, partial(open_footer, file))
        for file in files
    )
    return [
        (file, *result) for file, result in zip(files, run_in_parallel(spark, *tasks))
    ]


def _read_footers(
    summary: _FooterSummarizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs_cache = {}

    def summarize(file: str) -> tuple[str, int]:
        scheme, host, path = re.fullmatch(_URI_PATTERN, file, re.DOTALL).groups("")
        if (root := f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/") not in fs_cache:
            fs_cache[root] = FileSystem.from_uri(root)
        fs, base_path = fs_cache[root]
        return _summarize_file(
            summary, file, partial(fs.open_input_file, base_path.rstrip("/") + path)
        )

    for batch in batches:
        try:
            summaries, row_counts = zip(*map(summarize, batch["file"].to_pylist()))
        except (OSError, pa.ArrowException):
            summaries = row_counts = [None] * len(batch)
        summary_batch = batch.append_column("summary", pa.array(summaries, pa.string()))
        yield summary_batch.append_column("rows", pa.array(row_counts, pa.int64()))


def _summarize_file(
    summary: _FooterSummarizer, file: str, open_file: Callable[[], pa.NativeFile]
) -> tuple[str, int]:
    """Return a file's JSON summary and row count. The summary is JSON null if it is not Parquet."""
    with open_file() as stream:
        try:
            footer = pq.read_metadata(stream)
        except pa.ArrowInvalid:
            return json.dumps(None), 0
    return json.dumps(summary(file, footer), sort_keys=True), footer.num_rows


def _column_types(file: str, footer: pq.FileMetaData) -> dict[str, str]:
    types = {
        field.name: _spark_type_name(field.type)
        for field in footer.schema.to_arrow_schema()
    }
    for column in footer.schema:
        if "nanoseconds" in str(column.logical_type):
            types[column.path] = "time in nanoseconds"
    return types | dict.fromkeys(
        re.findall(r"/([^/=]+)=[^/]*(?=/)", file), PARTITION_COLUMN_TYPE
    )


def _time_ranges(file: str, footer: pq.FileMetaData) -> TimeRanges:
    row_groups = list(map(footer.row_group, range(footer.num_row_groups)))
    ranges = {}
    for index, column in enumerate(footer.schema):
        logical_type = json.loads(column.logical_type.to_json())
        scale = _MICROSECONDS_PER_UNIT.get(logical_type.get("timeUnit"))
        if (
            logical_type["Type"] != "Timestamp"
            or logical_type["isAdjustedToUTC"]
            or not scale
        ):
            continue
        group_stats = (
            (group.column(index).statistics, group.num_rows) for group in row_groups
        )
        populated_stats = [
            stats
            for stats, num_rows in group_stats
            if stats is None or stats.null_count != num_rows
        ]
        if all(stats is not None and stats.has_min_max for stats in populated_stats):
            bounds = [
                scale * bound
                for stats in populated_stats
                for bound in (stats.min_raw, stats.max_raw)
            ]
            ranges[column.path] = [(min(bounds), max(bounds))] if bounds else []
    return ranges


def _spark_type_name(kind: pa.DataType) -> str:
    """Return the Spark name of an Arrow type, or its Arrow name if Spark has no equivalent."""
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(kind)
