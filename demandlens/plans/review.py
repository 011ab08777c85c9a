"""The monthly forecast review of all portfolios, as a DAG of DataFrames::

    extracts -> brand volumes -> growth table, growth summary
    base rows -> fidelity -> fidelity table
    base rows of top items -> item months -> trend, lead rows -> five item tables, history
    base rows of top items -> brand months -> four brand summaries

All review classes produce the same lists; they differ in which intermediates they materialize.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange
from demandlens.operators import brands, exceptions, items, summaries
from demandlens.operators.periods import filter_month_range, with_month_offset
from demandlens.operators.portfolios import (
    BRAND_LEVELS,
    choose_brand_level,
    sum_candidate_brands,
    with_brand,
    with_scope_stats,
)
from demandlens.operators.presentation import report_payloads
from demandlens.operators.series import SERIES_KEY, sum_years
from demandlens.operators.years import pivot_years, unpivot_years
from demandlens.parallel import run_in_parallel
from demandlens.plans.scoring import ItemScoring
from demandlens.schemas import REPORT_TABLES
from demandlens.settings import (
    DEFAULT_SETTINGS,
    FIDELITY_MONTHS,
    LAST_MONTH,
    LAST_QUARTER,
    SCORED_MONTHS,
    Settings,
)
from demandlens.sources.clustering import BucketSpec
from demandlens.sources.workspace import materialize


class Review(ItemScoring):
    """Builds the results of one run. Materializes little, so it suits single-result queries."""

    def __init__(
        self,
        extracts: DataFrame,
        subscriptions: DataFrame,
        brand_overrides: DataFrame,
        run_date: date,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(extracts, subscriptions, brand_overrides, [run_date], settings)
        self.run_date = run_date

    def item_months(self, period: MonthOffsetRange = SCORED_MONTHS) -> DataFrame:
        """Return the monthly accuracy of the scored items."""
        return self._item_months(period)

    def item_quantities(self, period: MonthOffsetRange) -> DataFrame:
        """Return the monthly quantities of the scored items, without labels or error metrics."""
        return with_month_offset(
            items.sum_item_quantities(self.scored_rows(period)), self.run_date
        )

    def item_month_metrics(self) -> DataFrame:
        """Return ``item_months`` enriched with each item's deltas, segment and scorecard."""
        scores = items.with_scorecard(self._item_figures(SCORED_MONTHS))
        return items.item_month_metrics(scores, self.brand_levels())

    def forward_base(self) -> DataFrame:
        """Return the ``base`` rows for the months covered by the forecast fidelity check."""
        return self.base(FIDELITY_MONTHS)

    def brand_volumes(self) -> DataFrame:
        """Return the volume per brand and year."""
        return brands.brand_year_volume(self._branded_tallies(), self.run_date)

    def brand_months(self, period: MonthOffsetRange = SCORED_MONTHS) -> DataFrame:
        """Return the accuracy per brand and month, computed over the scored items."""
        return brands.brand_month_accuracy(self.scored_base(period))

    def brand_scorecard(self) -> DataFrame:
        """Return each brand's scorecard for the last closed month."""
        return brands.brand_scorecard(
            self.brand_months(LAST_MONTH), self.item_cut().compact
        )

    def brand_contribution(self) -> DataFrame:
        """Return each brand's contribution shares for the last three closed months."""
        return brands.brand_contribution(
            self.brand_months(LAST_QUARTER), self.item_cut().compact
        )

    def ranked_list(self, name: str) -> DataFrame:
        """Build one of the twelve ``LISTS`` by name."""
        run_date, settings = self.run_date, self.settings
        match name:
            case "growth_outliers":
                return exceptions.growth_outliers(
                    self.brand_volumes(), run_date, settings
                )
            case "negative_fva_items":
                return exceptions.negative_fva_items(self.quarter_leads(), settings)
            case "over_forecast_items":
                return exceptions.over_forecast_items(self.quarter_leads(), settings)
            case "under_forecast_items":
                return exceptions.under_forecast_items(self.quarter_leads(), settings)
            case "error_increase_items":
                return exceptions.error_increase_items(self.item_leads(), settings)
            case "error_contributor_items":
                return exceptions.error_contributor_items(self.item_leads(), settings)
            case "fidelity_items":
                return exceptions.fidelity_items(
                    self.forward_base(), run_date, settings
                )
            case "growth_shift_brands":
                return summaries.growth_shift_brands(
                    self.brand_volumes(), run_date, settings
                )
            case "negative_fva_brands":
                return summaries.negative_fva_brands(self.brand_scorecard(), settings)
            case "error_contributor_brands":
                return summaries.error_contributor_brands(
                    self.brand_contribution(), settings
                )
            case "over_forecast_brands":
                return summaries.over_forecast_brands(self.brand_scorecard(), settings)
            case "under_forecast_brands":
                return summaries.under_forecast_brands(self.brand_scorecard(), settings)
        raise KeyError(f"there is no list named {name!r}")

    def ranked_lists(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Build several lists concurrently and return them keyed by name."""
        builders = (partial(self.ranked_list, name) for name in names)
        return dict(zip(names, run_in_parallel(self.spark, *builders)))

    def documents(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        max_table_bytes: int | None = None,
        partitioner: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Build the report document for each portfolio.

        ``tables`` may supply lists that were already written, and ``max_table_bytes`` an upper
        bound on their size per portfolio. ``partitioner`` is passed to ``report_payloads``.
        """
        return report_payloads(
            self.portfolios().subscriptions,
            self.brand_levels(),
            self.item_months(),
            tables or self.ranked_lists(REPORT_TABLES),
            self.run_date,
            (
                None
                if max_table_bytes is None
                else max_table_bytes + self.item_cut().most_bytes
            ),
            partitioner,
        )

    def _branded_tallies(self) -> DataFrame:
        """Aggregate by brand from year-pivoted series, so extract rows skip the portfolio join."""

        def aggregate_by_brand() -> DataFrame:
            series = self._kept("yearly-series", self._yearly_series)
            candidate_sums = sum_candidate_brands(
                series, self.portfolios(), self.brand_overrides
            )
            partial_aggs = unpivot_years(materialize(candidate_sums, "possible-brands"))
            levels = choose_brand_level(
                partial_aggs, self.brand_overrides, self.settings
            )
            return with_brand(
                with_scope_stats(partial_aggs, materialize(levels, "brand-levels"))
            )

        return self._once("branded-tallies", aggregate_by_brand)

    def _yearly_series(self) -> DataFrame:
        """Range-partition pivoted series by brand, so the task matching a brand can also sum it."""
        # Descriptions (level7) are the longest strings, and only needed if a portfolio lists them.
        filter_levels = self.portfolios().product_levels
        key_cols = [
            name for name in SERIES_KEY if name != "level7" or name in filter_levels
        ]
        series = pivot_years(self._tallies(), key_cols, self.run_date)
        return series.repartitionByRange(*BRAND_LEVELS, F.xxhash64(*key_cols))


class FidelityReview(Review):
    """A review that materializes the forward base rows for reuse beyond the fidelity table."""

    def forward_base(self) -> DataFrame:
        return self._kept("forward-base", super().forward_base)


class MultiListReview(Review):
    """A review for building several lists, which also materializes their shared inputs."""

    def item_leads(self) -> DataFrame:
        return self._kept("item-leads", super().item_leads)

    def quarter_leads(self) -> DataFrame:
        return self.item_leads().filter(LAST_QUARTER.holds())

    def brand_volumes(self) -> DataFrame:
        return self._kept("brand-volumes", super().brand_volumes)

    def brand_months(self, period: MonthOffsetRange = SCORED_MONTHS) -> DataFrame:
        if period not in (LAST_MONTH, LAST_QUARTER):
            return super().brand_months(period)
        quarter = self._kept(
            "brand-months", partial(super().brand_months, LAST_QUARTER)
        )
        return filter_month_range(quarter, self.run_date, period)

    def brand_scorecard(self) -> DataFrame:
        return self._once("brand-scorecard", super().brand_scorecard)

    def _branded_tallies(self) -> DataFrame:
        """Assign yearly aggregates to portfolios, reusing the other lists' series matches."""
        return self._whole_scopes().route(self._tallies(), merge=sum_years)


class ItemTableReview(MultiListReview):
    """A review for the item tables, which projects lead rows to their metrics and the segment.

    This lets Spark prune the other forecast columns from upstream scans and shuffles.
    """

    def _leads(self, period: MonthOffsetRange) -> DataFrame:
        return super()._leads(period).select(*exceptions.LEAD_COLUMNS, "segment")


class FullReview(MultiListReview):
    """A review for full reports, which materializes all item months for the trend and the lists."""

    def _item_sums(self, period: MonthOffsetRange) -> DataFrame:
        return filter_month_range(
            self._once("item-sums", self._store_item_sums), self.run_date, period
        )

    def _store_item_sums(self) -> DataFrame:
        """Materialize the item sums, bucketed by portfolio if they are large.

        Bucketing avoids a shuffle when computing lead rows and trend records.
        """
        sums = super()._item_sums(SCORED_MONTHS)
        top_items = self.item_cut()
        if not top_items.large:
            return materialize(sums, "item-sums")
        bucket_spec = BucketSpec(["portfolio_id"], top_items.tasks)
        return bucket_spec.materialize(top_items.by_portfolio(sums), "item-sums")
