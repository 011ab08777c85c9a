"""Select each portfolio's highest-volume items for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.months import run_months
from demandlens.functions.numbers import exact_sum, round_sum
from demandlens.operators.joins import Lookup, collect_distinct_if_small, lookup_join
from demandlens.operators.portfolios import drop_null_items
from demandlens.operators.ranking import keep_ranked_keys, top_k
from demandlens.operators.series import scored_volume
from demandlens.operators.sizes import (
    fits_broadcast,
    fits_task,
    group_limit,
    estimate_row_bytes,
    shuffle_partitions,
    estimate_num_partitions,
)
from demandlens.schemas import REVIEWED_MEASURES
from demandlens.settings import SCORED_MONTHS, Settings
from demandlens.sources.workspace import materialize, materialize_with_metrics

RUN_KEY = ("portfolio_id", "run_month")
ITEM_KEY = (*RUN_KEY, "item")

_PORTFOLIO_ITEM_KEY = ("portfolio_id", "item")


def top_volume_items(
    scoped_series: DataFrame, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Return the top items by blended volume in the scored months, per run and portfolio.

    ``most_bytes`` is an upper bound on the size of the item's rolled-up rows in those months.
    """
    run_volumes = (
        F.struct(
            F.lit(run).alias("run_month"), exact_sum(scored_volume(run)).alias("volume")
        )
        for run in run_months(run_dates)
    )
    max_months = F.least("rows", F.lit(len(SCORED_MONTHS.offsets())))
    string_fields = scoped_series.select(
        "franchise", "item", "level5", "level6", "level7"
    )
    max_bytes = max_months * estimate_row_bytes(
        string_fields, spare_fields=len(REVIEWED_MEASURES) + 1
    )
    items = (
        drop_null_items(scoped_series)
        .groupBy(*_PORTFOLIO_ITEM_KEY)
        .agg(F.sum(max_bytes).alias("most_bytes"), F.array(*run_volumes).alias("runs"))
    )
    volumes = items.select(*_PORTFOLIO_ITEM_KEY, "most_bytes", F.inline("runs")).filter(
        "volume IS NOT NULL"
    )
    # For a single run, rank by portfolio only so downstream windows can reuse the partitioning.
    group_cols = RUN_KEY if len(run_months(run_dates)) > 1 else ["portfolio_id"]
    return top_k(
        volumes,
        group_cols,
        [F.desc(round_sum("volume")), "item"],
        settings.scored_items,
    )


@dataclass(frozen=True)
class ItemCut:
    """Filters scoped rows or series to the top items, avoiding a shuffle where possible.

    The full set of top items is too large to broadcast. However, only *crowded* portfolios, those
    that reach the top-k limit, can exclude any items, and those portfolios hold most of the rows.

    ``few_crowded`` is true if their top items can be broadcast. ``most_bytes`` is an upper bound on
    the size of any one portfolio's filtered base rows, and ``compact`` is true if that fits in one
    task. ``all_bytes`` is an upper bound on their total size across all portfolios and runs.
    """

    top_items: DataFrame
    several_runs: bool
    few_crowded: bool
    compact: bool
    most_bytes: int
    all_bytes: int

    @classmethod
    def compute(
        cls, scoped_series: DataFrame, run_dates: Sequence[date], settings: Settings
    ) -> "ItemCut":
        """Materialize the top items, and estimate the broadcast size and the portfolio sizes."""
        portfolio_window = Window.partitionBy("portfolio_id")
        ranked = top_volume_items(scoped_series, run_dates, settings).withColumns(
            {
                "crowded": F.max("rank").over(portfolio_window)
                == settings.scored_items,
                "portfolio_bytes": F.sum("most_bytes").over(portfolio_window),
            }
        )
        several_runs = len(run_months(run_dates)) > 1
        flagged_keys = ranked.select(
            *(ITEM_KEY if several_runs else _PORTFOLIO_ITEM_KEY), "crowded"
        )
        top_items, broadcast_bytes, max_portfolio_bytes, total_bytes = (
            materialize_with_metrics(
                ranked,
                "top-items",
                F.sum(F.when(F.col("crowded"), estimate_row_bytes(flagged_keys))),
                F.max("portfolio_bytes"),
                F.sum("most_bytes"),
            )
        )
        return cls(
            top_items,
            several_runs=several_runs,
            few_crowded=fits_broadcast(top_items.sparkSession, broadcast_bytes),
            compact=fits_task(top_items.sparkSession, max_portfolio_bytes),
            most_bytes=max_portfolio_bytes,
            all_bytes=total_bytes,
        )

    @property
    def large(self) -> bool:
        """Whether the scored rows of all portfolios may exceed the per-task size limit."""
        return not fits_task(self.top_items.sparkSession, self.all_bytes)

    @property
    def tasks(self) -> int:
        """The partition count for shuffling by portfolio, scaled to the scored rows of all runs."""
        spark = self.top_items.sparkSession
        return max(
            shuffle_partitions(spark),
            estimate_num_partitions(spark, self.all_bytes) if self.large else 0,
        )

    def oversized(self) -> Column | None:
        """Return a predicate matching the portfolios that are too large for one task.

        Returns None unless there are a few such portfolios and at least one other that fits.
        """
        is_oversized = F.col("portfolio_bytes") > group_limit(
            self.top_items.sparkSession
        )
        oversized_ids = collect_distinct_if_small(
            self.top_items.filter(is_oversized), "portfolio_id"
        )
        if (
            not oversized_ids
            or None in oversized_ids
            or self.top_items.filter(~is_oversized).isEmpty()
        ):
            return None
        return F.coalesce(F.col("portfolio_id").isin(oversized_ids), F.lit(False))

    def by_portfolio(self, df: DataFrame) -> DataFrame:
        """Repartition scored rows by portfolio. Rows already partitioned this way do not move."""
        if self.large:
            return df.repartition(self.tasks, "portfolio_id")
        return df.repartition("portfolio_id")

    def keep(self, scoped: DataFrame) -> DataFrame:
        """Filter to the items scored in any run. Requires a shuffle unless ``few_crowded``."""
        scoped = drop_null_items(scoped)
        if not self.few_crowded:
            item_lookup = Lookup(
                self.top_items.select(*_PORTFOLIO_ITEM_KEY), small=False
            )
            filtered = lookup_join(
                scoped,
                item_lookup,
                _PORTFOLIO_ITEM_KEY,
                "left_semi",
                count_keys_in=scoped,
            )
            return materialize(filtered, "scored")
        return self._without_unranked(scoped, _PORTFOLIO_ITEM_KEY)

    def of_own_run(self, df: DataFrame) -> DataFrame:
        """Filter item rows that were replicated per run to those scored in their own run.

        The rows must fall within their run's scored months. Avoids a shuffle if ``few_crowded``.
        """
        if not self.several_runs:
            return df
        if self.few_crowded:
            return self._without_unranked(df, ITEM_KEY)
        return keep_ranked_keys(df, self.top_items, ITEM_KEY)

    def _without_unranked(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        crowded_top_items = self.top_items.filter("crowded")
        keys_by_flag = {
            "_crowded": crowded_top_items.filter("rank = 1").select("portfolio_id"),
            "_ranked": crowded_top_items.select(*key),
        }
        for flag, keys in keys_by_flag.items():
            flagged_keys = (keys.distinct() if self.several_runs else keys).withColumn(
                flag, F.lit(True)
            )
            df = lookup_join(
                df, Lookup(flagged_keys, self.few_crowded), keys.columns, "left"
            )
        return df.filter("_ranked OR _crowded IS NULL").drop(*keys_by_flag)
