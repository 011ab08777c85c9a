"""File skipping for Parquet tables, based on timestamp min/max statistics.

Spark does not push ``timestamp_ntz`` predicates down to Parquet, so a filter on ``sales_date`` or
``loaded_at`` scans the whole table. The footers still record each file's min and max values.
Facts arrive in chronological order, so these statistics prune most files of a long history.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import truncate_to_month
from demandlens.sources.files import Location, get_input_files, literal_pattern
from demandlens.sources.footers import TimeRanges, find_time_ranges

ROWS_PER_FILE = 2_000_000

# Inclusive start and end, as dates or timestamp strings. None leaves that side unbounded.
Period = tuple[date | str | None, date | str | None]


@dataclass(frozen=True, eq=False)
class DatedTable:
    """A DataFrame and, if it is an unmodified read of a Parquet directory, that directory's path."""

    rows: DataFrame
    path: str | None = None

    @classmethod
    def of(cls, table: "DatedTable | DataFrame") -> "DatedTable":
        """Return a DatedTable unchanged, or wrap a DataFrame with file skipping disabled."""
        return table if isinstance(table, cls) else cls(table)

    def around(self, column: str, periods: Iterable[Period]) -> DataFrame:
        """Return all rows from the files whose timestamp range may overlap any of the periods.

        The caller must still filter the rows. A file is skipped only if its footer rules out a
        match, so files without statistics are always read.
        """
        bounds = [_period_to_micros(*period) for period in periods]

        def may_overlap(ranges: TimeRanges) -> bool:
            stats = ranges.get(column, [(-math.inf, math.inf)])
            return any(
                low < end and start <= high
                for low, high in stats
                for start, end in bounds
            )

        files = [
            file for file, ranges in self._time_ranges.items() if may_overlap(ranges)
        ]
        if len(files) == len(self._time_ranges):
            return self.rows
        if not files:
            return self.rows.limit(0)
        reader = self.rows.sparkSession.read.schema(self.rows.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(literal_pattern, files))

    @cached_property
    def _time_ranges(self) -> dict[str, TimeRanges]:
        """Timestamp ranges of the input files of ``rows``, cached so all readers share a snapshot."""
        spark = self.rows.sparkSession
        files = (
            get_input_files(self.rows)
            if self.path and Location(spark, self.path).exists()
            else []
        )
        return find_time_ranges(spark, files) if len(files) > 1 else {}


def write_in_time_order(
    df: DataFrame,
    path: str,
    month_col: str,
    secondary_col: str,
    file_rows: int = ROWS_PER_FILE,
) -> DatedTable:
    """Write a new table, range-partitioned by the month of ``month_col``, then ``secondary_col``.

    Files are similar in size: a skewed month, or even a single timestamp, is split across files.
    """
    month = truncate_to_month(month_col)
    num_rows, num_months = df.agg(F.count("*"), F.count_distinct(month)).first()
    num_files = num_rows // file_rows + num_months + 1
    df.repartitionByRange(
        num_files, month, secondary_col, F.xxhash64(*df.columns)
    ).write.parquet(path)
    return DatedTable(df.sparkSession.read.schema(df.schema).parquet(path), path)


def _period_to_micros(
    start: date | str | None, end: date | str | None
) -> tuple[float, float]:
    """Convert a period to a half-open microsecond range covering all of its last day or second."""

    def to_epoch_micros(timestamp: np.datetime64) -> int:
        return int(timestamp.astype("datetime64[us]").astype(np.int64))

    return (
        -math.inf if start is None else to_epoch_micros(np.datetime64(start)),
        math.inf if end is None else to_epoch_micros(np.datetime64(end) + 1),
    )
