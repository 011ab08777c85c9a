"""Aggregate extract rows into *series*: groups of rows with the same dataset and level values.

All rows of a series belong to the same portfolios, items and brands. Brand levels, top items and
routes can therefore be derived from a single pass over the extracts, and only the much smaller set
of series is replicated per portfolio.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import month_start
from demandlens.functions.numbers import exact_sum
from demandlens.functions.scores import blended_volume
from demandlens.schemas import LEVELS
from demandlens.settings import SCORED_MONTHS

SERIES_KEY = ("dataset", *LEVELS)


def to_partial_aggregates(extracts: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Convert each extract row to a partial aggregate for ``sum_series`` to merge.

    Volumes are computed in both selling and base units, since the unit depends on the portfolio.
    """
    volumes = {"whole": blended_volume(max(run_dates))}
    for run_date in run_dates:
        is_scored_month = F.col("month").between(
            *(month_start(run_date, offset) for offset in SCORED_MONTHS)
        )
        volumes[_scored_column_name(run_date)] = F.when(
            is_scored_month, F.zeroifnull(blended_volume(run_date))
        )
    return extracts.select(
        *SERIES_KEY,
        F.year("month").alias("calendar_year"),
        F.col("month").alias("first_month"),
        F.lit(1).alias("rows"),
        *(volume.alias(f"{name}_selling_units") for name, volume in volumes.items()),
        *(
            (v * F.zeroifnull("uom")).alias(f"{name}_base_units")
            for name, v in volumes.items()
        ),
    )


def sum_series(tallies: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Merge partial aggregates by series. Also accepts previously merged results."""
    volumes = (
        exact_sum(name).alias(name)
        for name in tallies.columns
        if name.endswith("_units")
    )
    return tallies.groupBy(*key).agg(
        F.min("first_month").alias("first_month"), F.sum("rows").alias("rows"), *volumes
    )


def sum_years(tallies: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by series ``key`` and calendar year."""
    return sum_series(tallies, [*key, "calendar_year"])


def total_volume() -> Column:
    """Return a matched series' blended volume over all its months, as of the latest run."""
    return _in_portfolio_units("whole")


def scored_volume(run_date: date) -> Column:
    """Return a matched series' blended volume in a run's scored months, or null if it has none."""
    return _in_portfolio_units(_scored_column_name(run_date))


def _scored_column_name(run_date: date) -> str:
    return f"scored_{run_date:%Y_%m}"


def _in_portfolio_units(prefix: str) -> Column:
    base_units = F.col(f"{prefix}_base_units")
    selling_units = F.col(f"{prefix}_selling_units")
    return F.when(F.col("converts"), base_units).otherwise(selling_units)
