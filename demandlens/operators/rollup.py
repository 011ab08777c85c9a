"""Roll up data that is too large for one task while minimizing shuffle and spill.

Most base rows come from a single extract row. Map-side aggregation therefore saves nothing, fills
the memory of the scan tasks, and scatters near-identical rows. Instead, rows are repartitioned by
their description, ``level7``, and aggregated afterwards. This keeps an item's months and a row's
copies across portfolios adjacent in the shuffle, where they compress well. Hot descriptions are
still aggregated before the shuffle, so that no single task receives all their rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.joins import hot_key_salt_buckets
from demandlens.operators.portfolios import BASE_KEY, rollup_base
from demandlens.operators.sizes import (
    fits_task,
    estimate_row_bytes,
    estimate_num_partitions,
)
from demandlens.parallel import ResultCache
from demandlens.schemas import REVIEWED_MEASURES

# One field for the month, plus two for each exact sum.
_SUM_FIELDS = 1 + 2 * len(REVIEWED_MEASURES)


def estimate_rollup_sizes(scoped_series: DataFrame) -> dict[str, Column]:
    """Return upper bounds in bytes on a matched series' aggregates, per month and in total."""
    string_fields = scoped_series.select(
        "franchise", "item", "level5", "level6", "level7"
    )
    row_bytes = estimate_row_bytes(string_fields, spare_fields=_SUM_FIELDS)
    return {"bytes_a_month": row_bytes, "all_bytes": row_bytes * F.col("rows")}


class RollupPlanner:
    """Chooses a partitioning strategy for ``rollup_base``.

    The choice is based on the matched series and the totals of their ``estimate_rollup_sizes``.
    """

    def __init__(self, scoped_series: DataFrame, bytes_a_month: int, all_bytes: int):
        self._series = scoped_series
        self._bytes_a_month = bytes_a_month
        self._all_bytes = all_bytes
        self._once = ResultCache()

    def base(
        self,
        extracts: DataFrame,
        assign_portfolios: Callable[[DataFrame], DataFrame],
        max_months: int | None = None,
        portfolio_partitions: int | None = None,
    ) -> DataFrame:
        """Assign extract rows to their portfolios and roll them up to base rows.

        ``max_months`` is an upper bound on the number of months the rows span, if known.
        ``portfolio_partitions`` repartitions large inputs by portfolio into that many partitions,
        as downstream windows require; each portfolio must be known to fit in one task.
        """
        spark = extracts.sparkSession
        size_bytes = self._all_bytes
        if max_months is not None:
            size_bytes = min(size_bytes, max_months * self._bytes_a_month)
        if fits_task(spark, size_bytes):
            return rollup_base(assign_portfolios(extracts))
        is_hot = self._once("hot", self._is_hot)
        non_hot = assign_portfolios(extracts.filter(~is_hot))
        hot_base = rollup_base(assign_portfolios(extracts.filter(is_hot)))
        if portfolio_partitions:
            return _rollup_by_portfolio(non_hot, hot_base, portfolio_partitions)
        return rollup_base(
            non_hot.repartition(estimate_num_partitions(spark, size_bytes), "level7")
        ).union(hot_base)

    def _is_hot(self) -> Column:
        return hot_key_salt_buckets(self._series, ["level7"], weight=F.col("rows")) > 1


def _rollup_by_portfolio(
    branded: DataFrame, preaggregated: DataFrame, tasks: int
) -> DataFrame:
    """Roll up rows in one shuffle, passing the ``preaggregated`` base rows through it unrounded."""
    sums = preaggregated.select(*BASE_KEY, F.struct(*REVIEWED_MEASURES).alias("_sums"))
    unioned = branded.select(*preaggregated.columns).unionByName(
        sums, allowMissingColumns=True
    )
    base = rollup_base(unioned.repartition(tasks, "portfolio_id"), "_sums")
    measures = (
        F.coalesce(f"_sums.{name}", name).alias(name) for name in REVIEWED_MEASURES
    )
    return base.select(*BASE_KEY, *measures)
