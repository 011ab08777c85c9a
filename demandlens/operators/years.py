"""Pivot yearly volumes into columns, so a series is shuffled and matched once for all its years.

A pivoted row holds ``YEARS_PER_ROW`` years starting at ``first_year``; longer histories span
several rows. Volumes stay split into their two exact-sum components, so multi-stage aggregation
adds no rounding error.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import PARTS_PER_UNIT, exact_sum_parts

YEARS_PER_ROW = 6

_VOLUME_COLUMNS = ("whole_selling_units", "whole_base_units")
_METRIC_COLUMNS = (
    "rows",
    *(f"{volume}_{part}" for volume in _VOLUME_COLUMNS for part in PARTS_PER_UNIT),
)
_PIVOTED_COLUMNS = {
    f"{name}_{offset}": (name, offset)
    for name in _METRIC_COLUMNS
    for offset in range(YEARS_PER_ROW)
}


def pivot_years(
    partial_aggs: DataFrame, key_cols: Sequence[str], run_date: date
) -> DataFrame:
    """Sum the output of ``series.to_partial_aggregates`` by key and pivot the years into columns.

    The ``YEARS_PER_ROW`` years ending with the year after ``run_date`` share one row.
    """
    year = F.col("calendar_year")
    offset = F.zeroifnull(F.pmod(year - (run_date.year + 2), YEARS_PER_ROW))
    parts = {
        f"{v}_{part}": expr
        for v in _VOLUME_COLUMNS
        for part, expr in exact_sum_parts(v).items()
    }
    with_offset = partial_aggs.withColumns(
        {**parts, "place": offset, "first_year": year - offset}
    )
    exprs = (
        F.expr(f"if(place = {i}, {name}, NULL)")
        for name, i in _PIVOTED_COLUMNS.values()
    )
    return _sum_by_key(with_offset, key_cols, exprs)


def sum_pivoted(pivoted: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Re-aggregate pivoted rows by a different key."""
    return _sum_by_key(pivoted, key_cols, _PIVOTED_COLUMNS)


def unpivot_years(pivoted: DataFrame) -> DataFrame:
    """Unpivot to partial aggregates: one row per non-empty year, plus one for any remainder."""

    def build_struct_sql(offset: int, part: str) -> str:
        year = f"first_year + {offset}"
        row_count = "0L" if part == "rest" else f"rows_{offset}"
        volumes = (
            f"{v}_{part}_{offset} / {PARTS_PER_UNIT[part]}D AS {v}"
            for v in _VOLUME_COLUMNS
        )
        return f"struct({year} AS calendar_year, {row_count} AS rows, {', '.join(volumes)})"

    structs = (
        build_struct_sql(i, part)
        for i in range(YEARS_PER_ROW)
        for part in PARTS_PER_UNIT
    )
    unpivoted = pivoted.selectExpr("*", f"inline(array({', '.join(structs)}))")
    any_nonzero = " OR ".join(f"{name} <> 0" for name in ("rows", *_VOLUME_COLUMNS))
    return unpivoted.filter(any_nonzero).drop("first_year", *_PIVOTED_COLUMNS)


def _sum_by_key(
    df: DataFrame, key_cols: Sequence[str], exprs: Iterable[Column | str]
) -> DataFrame:
    sums = (F.sum(expr).alias(name) for name, expr in zip(_PIVOTED_COLUMNS, exprs))
    return df.groupBy(*key_cols, "first_year").agg(
        F.min("first_month").alias("first_month"), *sums
    )
