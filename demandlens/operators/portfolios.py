"""Route extract rows to every portfolio whose scope includes them.

Portfolios are matched with a join instead of a loop. Their product lists are exploded into one row
per value, each extract row is exploded into one join key per product level in use, and the two are
equi-joined. A portfolio has a single product level, so it matches a row at most once.

A portfolio's locations and options are broadcast once, not once per product. Lists that are still
too large to broadcast are joined to the distinct series instead. The levels with the smallest
lists are still broadcast, and series are shuffled only for the remaining levels at which they may
match. The rows are then joined to the resulting series-to-portfolio routes, so they are shuffled
once instead of once per level.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from demandlens.functions.levels import level_position, levels_at, value_at_level
from demandlens.functions.numbers import any_of, total, sum_columns
from demandlens.operators.bloom import build_bloom_filters
from demandlens.operators.joins import Lookup, lookup_join, measure
from demandlens.operators.routes import MergeFn, Routes
from demandlens.operators.series import SERIES_KEY, total_volume
from demandlens.operators.sizes import fits_broadcast, estimate_row_bytes
from demandlens.operators.subscriptions import parse_subscriptions, valid_subscriptions
from demandlens.operators.years import sum_pivoted
from demandlens.schemas import (
    LEVELS,
    LOCATION_LEVELS,
    PRODUCT_LEVELS,
    QUANTITIES,
    REVIEWED_MEASURES,
)
from demandlens.settings import Settings
from demandlens.sources.workspace import materialize

BASE_KEY = ("portfolio_id", "franchise", "item", "level7", "brand", "month")
BRAND_LEVELS = ("level5", "level6")

_SCOPE_STATS = ("brand_position", "scope_start", "scope_volume")

# Join key for brand overrides.
_OVERRIDE_KEY = ("country", "business_unit")

# The only columns broadcast for each listed product.
_PRODUCT_ENTRY_COLUMNS = ("product_key", "product", "portfolio_id")


@dataclass(frozen=True)
class Portfolios:
    """Valid subscriptions and the metadata needed to plan joins against them.

    ``small`` is true if all can be broadcast. Those at ``short_levels`` can be broadcast regardless.
    """

    subscriptions: DataFrame
    location_levels: tuple[str, ...]
    product_levels: tuple[str, ...]
    item_levels: tuple[str, ...]
    small: bool
    carried: tuple[str, ...] = ("portfolio_id", "item_position", "converts")
    routes: Routes | None = None
    short_levels: tuple[str, ...] = ()

    @classmethod
    def from_subscriptions(cls, subscriptions: DataFrame) -> "Portfolios":
        """Validate raw subscriptions, then compute their size and the levels in use in one job."""
        dimensions = ("location", "product", "item")
        valid_df = valid_subscriptions(parse_subscriptions(subscriptions)).withColumns(
            {f"{dim}_position": level_position(f"{dim}_level") for dim in dimensions}
        )
        products_df = _explode_listed_products(valid_df, cls.carried)
        scope_bytes = estimate_row_bytes(
            _select_scope_attributes(valid_df, cls.carried),
            spare_fields=len(_SCOPE_STATS),
        )
        is_first = F.col("list_place") == 0
        row_bytes = estimate_row_bytes(
            products_df.select(*_PRODUCT_ENTRY_COLUMNS)
        ) + F.when(is_first, scope_bytes).otherwise(0)
        bytes_by_level = (
            F.sum(F.when(_is_product_level_in([level]), F.col("bytes")))
            for level in PRODUCT_LEVELS
        )
        sizes, ids_are_unique, *used_positions = (
            products_df.withColumn("bytes", row_bytes)
            .agg(
                F.array(*bytes_by_level),
                F.count_if(is_first) == F.count_distinct("portfolio_id"),
                *(F.collect_set(f"{dim}_position") for dim in dimensions),
            )
            .first()
        )
        location_levels, product_levels, item_levels = map(levels_at, used_positions)

        def can_broadcast(size: int) -> bool:
            # Only the broadcast path needs unique IDs, as it joins scope attributes by ID.
            return ids_are_unique and fits_broadcast(valid_df.sparkSession, size)

        sizes = {level: size for level, size in zip(PRODUCT_LEVELS, sizes) if size}
        cumulative_sizes = zip(
            sorted(sizes, key=sizes.get), accumulate(sorted(sizes.values()))
        )
        return cls(
            valid_df,
            location_levels=location_levels or LOCATION_LEVELS,
            product_levels=product_levels or PRODUCT_LEVELS,
            item_levels=item_levels or PRODUCT_LEVELS,
            small=can_broadcast(sum(sizes.values())),
            short_levels=tuple(
                level for level, size in cumulative_sizes if can_broadcast(size)
            ),
        )

    @property
    def scope_key(self) -> tuple[str, ...]:
        """The columns that determine which portfolios a row belongs to."""
        return ("dataset", *self.location_levels, *self.product_levels)

    @property
    def ids(self) -> Lookup:
        """The portfolio IDs as a lookup table."""
        return Lookup(self.subscriptions.select("portfolio_id"), self.small)

    def among(self, ids: DataFrame) -> "Portfolios":
        """Filter to the portfolios whose ``portfolio_id`` appears in ``ids``."""
        filtered_df = self.subscriptions.join(ids, "portfolio_id", "left_semi")
        return replace(self, subscriptions=filtered_df, routes=None)

    def with_brand_levels(self, brand_levels: DataFrame) -> "Portfolios":
        """Return a copy that also adds ``brand`` to each matched row."""
        return replace(
            self,
            subscriptions=self.subscriptions.join(
                _select_scope_stats(brand_levels), "portfolio_id"
            ),
            carried=(*self.carried, *_SCOPE_STATS),
            routes=None,
        )

    def along(self, scoped_series: DataFrame, all_routes: Routes) -> "Portfolios":
        """Return a copy that routes only the rows of the given, already matched, series.

        Items and brands are resolved up front to avoid shuffling their source level columns.
        """
        routes_df = self._with_labels(scoped_series.select(*SERIES_KEY, *self.carried))
        return replace(self, routes=replace(all_routes, table=routes_df))

    def by_scope_key(self, extracts: DataFrame, *also: str) -> GroupedData:
        """Group rows by ``scope_key`` and any extra columns in ``also``."""
        return extracts.groupBy(*dict.fromkeys([*self.scope_key, *also]))

    def assign(self, extracts: DataFrame) -> DataFrame:
        """Return each extract row once per matching portfolio, with ``item`` and converted units."""
        return self.route(extracts).withColumns(convert_uom("converts"))

    def route(self, df: DataFrame, merge: MergeFn | None = None) -> DataFrame:
        """Like ``assign`` for any rows with the level columns, leaving other columns unchanged.

        If a shuffle is needed, ``merge`` can pre-aggregate the rows; see ``Routes.follow``.
        """
        if self.routes:
            return self.routes.follow(df, merge)
        if self.small:
            return self.match(df)
        return self._with_labels(self._find_routes(df).follow(df, merge))

    def match(self, aggregated_df: DataFrame) -> DataFrame:
        """Like ``route`` for ``reusable`` rows that are already aggregated across months."""
        return self._with_labels(self.pair(aggregated_df))

    def pair(self, df: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join rows to the portfolio scopes. Only the ``scope_key`` columns are required.

        With ``keep_unmatched``, every row is returned at least once and ``in_scope`` flags the
        actual matches.
        """
        shuffle_levels = tuple(
            level for level in self.product_levels if level not in self.short_levels
        )
        if self.short_levels and shuffle_levels:
            subsets = self._at(self.short_levels, small=True), self._at(
                shuffle_levels, small=False
            )
            broadcast_df, shuffled_df = (
                subset.pair(df, keep_unmatched) for subset in subsets
            )
            return broadcast_df.union(shuffled_df)
        key_exprs = (
            _product_key(LEVELS.index(level) + 1, level)
            for level in self.product_levels
        )
        keyed_df = df.selectExpr(
            "*", f"explode(array({', '.join(key_exprs)})) AS product_key"
        )
        candidates_df = self._candidates(
            keyed_df, "left" if keep_unmatched else "inner"
        )

        # Hashes can collide, so recheck exact values. Nesting keeps the check out of the join key.
        product = value_at_level("product_position", self.product_levels)
        location = value_at_level("location_position", self.location_levels)
        is_listed = F.array_contains("location_values", location) & (
            product == F.col("product")
        )
        in_scope = F.when(is_listed, F.col("dataset")) == F.col("listed_dataset")
        columns = (*df.columns, *self.carried)
        if keep_unmatched:
            return candidates_df.select(
                *columns, F.coalesce(in_scope, F.lit(False)).alias("in_scope")
            )
        return candidates_df.filter(in_scope).select(*columns)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize the rows if shuffle joins are used, since those reread them to count keys."""
        return df if self.small else materialize(df, "matched")

    def _at(self, levels: tuple[str, ...], small: bool) -> "Portfolios":
        filtered_df = self.subscriptions.filter(_is_product_level_in(levels))
        return replace(
            self,
            subscriptions=filtered_df,
            product_levels=levels,
            small=small,
            short_levels=(),
        )

    def _candidates(self, keyed_df: DataFrame, how: str) -> DataFrame:
        products_df = _explode_listed_products(self.subscriptions, self.carried)
        if self.small:
            product_lookup = Lookup(
                products_df.select(*_PRODUCT_ENTRY_COLUMNS), small=True
            )
            scope_lookup = Lookup(
                _select_scope_attributes(self.subscriptions, self.carried), small=True
            )
            joined_df = lookup_join(keyed_df, product_lookup, ["product_key"], how)
            return lookup_join(joined_df, scope_lookup, ["portfolio_id"], how)
        if how == "inner":
            keyed_df = keyed_df.filter(_product_key_prefilter(products_df))
        shuffle_lookup = Lookup(products_df, small=False)
        return lookup_join(
            keyed_df, shuffle_lookup, ["product_key"], how, count_keys_in=keyed_df
        )

    def _find_routes(self, df: DataFrame) -> Routes:
        key_counts_df = self.reusable(
            self.by_scope_key(df).agg(F.count("*").alias("rows"))
        )
        routes_df = materialize(self.pair(key_counts_df).drop("rows"), "routes")
        return Routes.over(routes_df, key_counts_df, self.scope_key)

    def _with_labels(self, matched_df: DataFrame) -> DataFrame:
        labelled_df = matched_df.withColumn(
            "item", value_at_level("item_position", self.item_levels)
        )
        return (
            with_brand(labelled_df) if "brand_position" in self.carried else labelled_df
        )


def convert_uom(flag_col: str) -> dict[str, Column]:
    """Convert quantities to base units where ``flag_col`` is true; a null ``uom`` makes them null."""
    return {name: F.expr(f"{name} * if({flag_col}, uom, 1)") for name in QUANTITIES}


def choose_brand_level(
    scoped_series: DataFrame,
    overrides: DataFrame,
    settings: Settings,
    **extra_sums: Column,
) -> DataFrame:
    """Choose ``level5`` or ``level6`` as each portfolio's brand level.

    Uses ``level6`` if there are too few ``level5`` brands to compare, or if all rows belong to a
    single country and business unit listed in ``overrides``. The result also includes scope-level
    statistics: row count, first month, volume and the sum of each column in ``extra_sums``.
    """
    series = _with_override(scoped_series, overrides)
    brand_count = F.count_distinct(F.struct("level5"))
    is_overridden = F.expr(
        "count(override) = count(*) AND min(override) = max(override)"
    )
    use_level6 = (brand_count < settings.min_level5_brands) | is_overridden
    return series.groupBy("portfolio_id").agg(
        brand_count.alias("level5_count"),
        is_overridden.alias("overridden"),
        F.when(use_level6, "level6").otherwise("level5").alias("brand_level"),
        F.sum("rows").alias("scoped_rows"),
        F.min("first_month").alias("scope_start"),
        total(total_volume()).alias("scope_volume"),
        *(F.sum(value).alias(name) for name, value in extra_sums.items()),
    )


def sum_candidate_brands(
    pivoted_series: DataFrame, portfolios: Portfolios, overrides: DataFrame
) -> DataFrame:
    """Sum materialized, year-pivoted series (see ``years``) by portfolio and candidate brand.

    The result is still valid input for ``choose_brand_level``, since countries and business units
    with an override are grouped separately.
    """
    matched_df = portfolios.pair(_with_override(pivoted_series, overrides))
    override_cols = {
        name: F.when(F.col("override").isNotNull(), F.col(name))
        for name in _OVERRIDE_KEY
    }
    return sum_pivoted(
        matched_df.withColumns(override_cols),
        ["portfolio_id", "converts", *BRAND_LEVELS, *_OVERRIDE_KEY],
    )


def with_brand(scoped_df: DataFrame) -> DataFrame:
    """Add ``brand`` from the level given by each row's ``brand_position``."""
    return scoped_df.withColumn("brand", value_at_level("brand_position", BRAND_LEVELS))


def with_scope_stats(scoped_series: DataFrame, brand_levels: DataFrame) -> DataFrame:
    """Add the same scope statistics as ``Portfolios.with_brand_levels`` to matched series.

    If the join shuffles, the result is materialized so it is as cheap to reread as the input.
    """
    (stats_lookup,) = measure(_select_scope_stats(brand_levels))
    joined_df = lookup_join(
        scoped_series, stats_lookup, ["portfolio_id"], count_keys_in=scoped_series
    )
    return joined_df if stats_lookup.small else materialize(joined_df, "branded")


def rollup_base(branded_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate over locations. Errors are measured at this grain, so they net across countries."""
    return branded_df.groupBy(*BASE_KEY, *extra_keys).agg(
        *sum_columns(REVIEWED_MEASURES)
    )


def drop_null_items(df: DataFrame) -> DataFrame:
    """Drop rows with a null item. Such rows count only towards their brand's volume."""
    return df.filter(F.col("item").isNotNull())


def _with_override(series: DataFrame, overrides: DataFrame) -> DataFrame:
    (lookup,) = measure(
        overrides.select(*_OVERRIDE_KEY, F.xxhash64(*_OVERRIDE_KEY).alias("override"))
    )
    deduplicated_lookup = Lookup(lookup.table.distinct(), lookup.small)
    return lookup_join(
        series, deduplicated_lookup, _OVERRIDE_KEY, "left", count_keys_in=series
    )


def _select_scope_stats(brand_levels: DataFrame) -> DataFrame:
    stats_df = brand_levels.withColumn("brand_position", level_position("brand_level"))
    return stats_df.select("portfolio_id", *_SCOPE_STATS)


def _select_scope_attributes(
    subscriptions: DataFrame, carried: tuple[str, ...]
) -> DataFrame:
    """Select the attributes shared by all products in a subscription."""
    return subscriptions.selectExpr(
        *carried,
        "dataset AS listed_dataset",
        "location_position",
        "location_values",
        "product_position",
    )


def _is_product_level_in(levels: Iterable[str]) -> Column:
    return F.col("product_position").isin([LEVELS.index(level) + 1 for level in levels])


def _explode_listed_products(
    subscriptions: DataFrame, carried: tuple[str, ...]
) -> DataFrame:
    products = F.posexplode("product_values").alias("list_place", "product")
    key_expr = f"{_product_key('product_position', 'product')} AS product_key"
    products_df = subscriptions.select("*", products)
    return _select_scope_attributes(
        products_df, (*carried, "list_place", "product", key_expr)
    )


def _product_key_prefilter(products_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that is false only for an unlisted ``product_key``."""
    keys_df = products_df.select(F.lit("products").alias("list"), "product_key")
    bloom_filters = build_bloom_filters(keys_df, "list", "product_key").values()
    return any_of(
        bloom_filter.may_hold("product_key") for bloom_filter in bloom_filters
    )


def _product_key(position: int | str, value: str) -> str:
    """Return SQL for a numeric join key derived from the dataset, product level and value.

    Joining on it is much faster than on the three strings. The low bits encode the level, so a
    row never produces duplicate keys.
    """
    return f"if({value} IS NULL, NULL, shiftleft(xxhash64(dataset, {value}), 4) + {position})"
