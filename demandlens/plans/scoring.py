"""Score the top items of all portfolios, for one monthly run or for several at once::

extracts -> series -> each portfolio's brand level and top items
extracts -> base rows of top items -> item months -> lead rows -> history
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange, month_range
from demandlens.operators import items
from demandlens.operators.periods import explode_by_run, filter_month_range
from demandlens.operators.portfolios import (
    Portfolios,
    choose_brand_level,
    with_scope_stats,
)
from demandlens.operators.rollup import RollupPlanner, estimate_rollup_sizes
from demandlens.operators.routes import Routes
from demandlens.operators.selection import ItemCut
from demandlens.operators.series import SERIES_KEY, sum_series, to_partial_aggregates
from demandlens.parallel import ResultCache, run_in_parallel
from demandlens.settings import (
    DEFAULT_SETTINGS,
    LAST_MONTH,
    LAST_QUARTER,
    SCORED_MONTHS,
    Settings,
)
from demandlens.sources.workspace import materialize, materialize_with_metrics

# Months after the run count towards an item's volume, but not towards its other metrics.
_MONTHS_THROUGH_RUN = MonthOffsetRange(SCORED_MONTHS.first, 0)


class ItemScoring:
    """Builds the query plan for each result, reading only the months and columns it needs.

    ``extracts`` must be conformed (see ``operators.extracts.conform``) or come from an extract
    store; ``subscriptions`` are raw, and invalid ones are ignored. Everything downstream depends on
    the series, brand levels and top items, so they are computed and cached on first use. Multiple
    runs share these intermediates and the roll-up. Instances are thread-safe.
    """

    def __init__(
        self,
        extracts: DataFrame,
        subscriptions: DataFrame,
        brand_overrides: DataFrame,
        run_dates: Sequence[date],
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = extracts.sparkSession
        self.extracts = extracts
        self.subscriptions = subscriptions
        self.brand_overrides = brand_overrides
        self.run_dates = run_dates
        self.settings = settings
        self._once = ResultCache()

    def portfolios(self) -> Portfolios:
        """Return the portfolios defined by the valid subscriptions."""
        return self._once(
            "portfolios", lambda: Portfolios.from_subscriptions(self.subscriptions)
        )

    def brand_levels(self) -> DataFrame:
        """Return the brand level, size, first month and volume of each non-empty portfolio."""
        return self._once("scopes", self._measure_scopes)[0]

    def item_cut(self) -> ItemCut:
        """Return the top items selected for scoring."""
        inputs = (self._scoped_series(), self.run_dates, self.settings)
        return self._once("item-cut", lambda: ItemCut.compute(*inputs))

    def base(self, period: MonthOffsetRange | None = None) -> DataFrame:
        """Aggregate each portfolio across locations, for ``period`` or all months if it is None."""
        assign = self._whole_scopes().assign
        return self._rollup().base(self._rows(period), assign, self._months(period))

    def scored_rows(self, period: MonthOffsetRange) -> DataFrame:
        """Return the rows of each portfolio's scored items, filtered before any roll-up."""
        return self._scored_assignment()(self._rows(period))

    def scored_base(self, period: MonthOffsetRange) -> DataFrame:
        """Aggregate ``scored_rows`` across locations; see ``RollupPlanner.base``."""
        assign = self._scored_assignment()
        return self._rollup().base(self._rows(period), assign, self._months(period))

    def item_leads(self) -> DataFrame:
        """Return each scored item's latest closed month, with its deltas, segment and scorecard."""
        return self._leads(_MONTHS_THROUGH_RUN)

    def quarter_leads(self) -> DataFrame:
        """Return last quarter's lead rows without deltas or segment, reading only three months."""
        return self._leads(LAST_QUARTER).drop("segment", *items.DELTAS)

    def history_slice(self) -> DataFrame:
        """Return the metrics for the last closed month of each run."""
        last_month = self.item_leads().filter(LAST_MONTH.holds())
        return items.item_month_metrics(last_month, self.brand_levels())

    def _kept(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return self._once(name, lambda: materialize(build_df(), name))

    def _rows(self, period: MonthOffsetRange | None) -> DataFrame:
        return (
            self.extracts
            if period is None
            else filter_month_range(self.extracts, self.run_dates, period)
        )

    def _months(self, period: MonthOffsetRange | None) -> int | None:
        """Return the number of months ``_rows`` covers for a period, or None if it is unbounded."""
        if period is None or period.first is None:
            return None
        run_months = month_range(min(self.run_dates), max(self.run_dates))
        return len(run_months) + period.last - period.first

    def _tallies(self) -> DataFrame:
        return to_partial_aggregates(self.extracts, self.run_dates)

    def _series(self) -> DataFrame:
        return self._kept("series", lambda: sum_series(self._tallies()))

    def _scoped_series(self) -> DataFrame:
        def match_series() -> DataFrame:
            series, portfolios = run_in_parallel(
                self.spark, self._series, self.portfolios
            )
            return portfolios.reusable(portfolios.match(series))

        return self._once("scoped-series", match_series)

    def _branded(self) -> Portfolios:
        brand_levels = self.brand_levels()
        return self.portfolios().with_brand_levels(brand_levels)

    def _whole_scopes(self) -> Portfolios:
        if (portfolios := self._branded()).small:
            return portfolios
        return self._once("routes", lambda: self._along(self._scoped_series()))

    def _scored_assignment(self) -> Callable[[DataFrame], DataFrame]:
        def route_scored_series() -> Portfolios:
            return self._along(top_items.keep(self._scoped_series()))

        top_items, portfolios = run_in_parallel(
            self.spark, self.item_cut, self._branded
        )
        if portfolios.small and top_items.few_crowded:
            return lambda df: top_items.keep(portfolios.assign(df))
        return self._once("scored-routes", route_scored_series).assign

    def _rollup(self) -> RollupPlanner:
        return self._once("scopes", self._measure_scopes)[1]

    def _measure_scopes(self) -> tuple[DataFrame, RollupPlanner]:
        """Materialize the brand levels and estimate the roll-up sizes in the same pass."""
        series = self._scoped_series()
        sizes = estimate_rollup_sizes(series)
        levels = choose_brand_level(
            series, self.brand_overrides, self.settings, **sizes
        )
        materialized, *totals = materialize_with_metrics(
            levels, "brand-levels", *map(F.sum, sizes)
        )
        return materialized.drop(*sizes), RollupPlanner(series, *totals)

    def _along(self, scoped_series: DataFrame) -> Portfolios:
        branded_series = with_scope_stats(scoped_series, self.brand_levels())
        return self._branded().along(
            branded_series, self._once("all-routes", self._all_routes)
        )

    def _all_routes(self) -> Routes:
        return Routes.over(self._scoped_series(), self._series(), SERIES_KEY)

    def _item_sums(self, period: MonthOffsetRange) -> DataFrame:
        top_items, _ = run_in_parallel(self.spark, self.item_cut, self.brand_levels)
        assign = self._scored_assignment()

        def aggregate(predicate: Column, compact: bool) -> DataFrame:
            base = self._rollup().base(
                self._rows(period),
                lambda df: assign(df).filter(predicate),
                self._months(period),
                top_items.tasks if compact else None,
            )
            # Partitioning by portfolio lets the aggregation and later windows share one shuffle.
            return items.sum_item_months(
                top_items.by_portfolio(base) if compact else base
            )

        if top_items.compact or (oversized := top_items.oversized()) is None:
            return aggregate(F.lit(True), top_items.compact)
        # Only portfolios too large for a single task incur the extra shuffles.
        return aggregate(~oversized, True).union(
            top_items.by_portfolio(aggregate(oversized, False))
        )

    def _item_months(self, period: MonthOffsetRange) -> DataFrame:
        return self._scored(self._item_sums(period), period)

    def _scored(self, sums: DataFrame, period: MonthOffsetRange) -> DataFrame:
        return items.with_accuracy(
            explode_by_run(sums, self.run_dates, period), self.settings
        )

    def _item_figures(self, period: MonthOffsetRange) -> DataFrame:
        # Shuffle for the window functions before rows gain score columns and are exploded by run.
        sums = self._item_sums(period)
        item_months = self._scored(self.item_cut().by_portfolio(sums), period)
        return items.with_item_metrics(item_months, self.settings)

    def _leads(self, period: MonthOffsetRange) -> DataFrame:
        lead_rows = self._item_figures(period).filter("is_lead")
        return items.with_scorecard(self.item_cut().of_own_run(lead_rows))
