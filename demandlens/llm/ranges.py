"""Column expressions over arrays of half-open ranges ``[first, end)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGES_TYPE = "array<struct<first int, end int>>"


def span(first: Column, end: Column) -> Column:
    """Build a struct for the range ``[first, end)``."""
    return F.struct(first.alias("first"), end.alias("end"))


def complement_ranges(ranges: Column, upper_bound: Column) -> Column:
    """Return the complement of sorted ranges within ``[0, upper_bound)``. Null is treated as empty."""
    gap_starts = F.array_prepend(F.coalesce(ranges["end"], F.array()), 0)
    gap_ends = F.array_append(F.coalesce(ranges["first"], F.array()), upper_bound)
    return F.filter(
        F.zip_with(gap_starts, gap_ends, span), lambda gap: gap.first < gap.end
    )


def merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges in a sorted array."""
    max_int = F.lit(2**31 - 1)
    wrapped_gaps = F.transform(
        F.array(ranges), lambda spans: complement_ranges(spans, max_int)
    )
    return F.transform(wrapped_gaps, lambda gaps: complement_ranges(gaps, max_int))[0]


def normalize_ranges(ranges: Column) -> Column:
    """Return sorted, non-nested ranges that cover the same positions."""
    return F.zip_with(F.sort_array(ranges["first"]), F.sort_array(ranges["end"]), span)
