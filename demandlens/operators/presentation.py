"""Format results as display text, report documents and notification messages."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import month_label, month_offset, month_start
from demandlens.functions.records import (
    to_json_string,
    collect_sorted_records,
    with_sort_keys,
)
from demandlens.functions.text import (
    empty_as_null,
    number_text,
    percent_text,
    report_title,
    scope_label,
)
from demandlens.operators.exceptions import growth_year_columns
from demandlens.operators.joins import salted_join
from demandlens.operators.ranking import top_k
from demandlens.operators.sizes import (
    DOCUMENT_LIMIT_SETTING,
    document_limit,
    estimate_row_bytes,
)
from demandlens.settings import FIDELITY_MONTHS, Settings

TREND_FIELDS = (
    "item",
    "brand",
    "month",
    "actual",
    "fcst_stat",
    "fcst_df",
    "l2_df",
    "l2_stat",
)

# Default sort columns for records. Columns missing from a section are skipped.
_RECORD_ORDER = ("rank", "measure", "calendar_year", "month", "item")


def formatted_scorecard(scorecard: DataFrame) -> DataFrame:
    """Format item scorecard metrics as whole numbers and percentages with one decimal place."""
    return scorecard.select(
        "portfolio_id",
        "item",
        *(number_text(name).alias(name) for name in ("actual_3m", "df_abs_err_3m")),
        *(
            percent_text(name).alias(name)
            for name in ("df_acc_3m", "stat_acc_3m", "fva_3m")
        ),
        *(
            percent_text(name, grouped=True).alias(name)
            for name in ("df_bias_3m", "order_share_3m", "df_err_share_3m")
        ),
    )


def formatted_item_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Format the item tables' metrics as text and unpivot them to one row per cell.

    Errors and forecast changes are formatted as whole numbers, all other metrics as percentages.
    """

    def format_cells(name: str, df: DataFrame) -> DataFrame:
        id_cols = ["portfolio_id", "list_name", "rank", "item"]
        metric_cols = [
            c
            for c, dtype in df.dtypes
            if dtype in ("double", "bigint") and c not in id_cols
        ]
        if name in ("error_increase_items", "fidelity_items"):
            formatter = number_text
        else:
            formatter = partial(percent_text, grouped=name != "negative_fva_items")
        formatted = df.withColumns(
            {"list_name": F.lit(name), **{c: formatter(c) for c in metric_cols}}
        )
        return formatted.unpivot(id_cols, metric_cols, "column_name", "text")

    return reduce(
        DataFrame.union, (format_cells(name, df) for name, df in tables.items())
    )


def formatted_growth_table(outliers: DataFrame, run_date: date) -> DataFrame:
    """Format the growth table, with volumes as whole numbers and growth as percentages."""
    is_growth = F.col("measure") == "growth"
    return outliers.withColumns(
        {
            year: F.when(is_growth, percent_text(year)).otherwise(number_text(year))
            for year in growth_year_columns(run_date)
        }
    )


def summary_chart_bars(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Build chart data for the five brand summaries: one row per bar, with its value and label.

    Growth bars use the year's volume as the value but the year's growth as the label.
    """

    def build_bars(
        name: str, series: Column, value_col: str, label: Column
    ) -> DataFrame:
        return summaries[name].select(
            "portfolio_id",
            F.lit(name).alias("chart"),
            "rank",
            "brand",
            series.cast("string").alias("series"),
            F.col(value_col).alias("bar_value"),
            label.alias("bar_label"),
        )

    charts = [
        build_bars(
            "growth_shift_brands",
            F.col("calendar_year"),
            "volume",
            percent_text("growth", 0),
        ),
        build_bars("negative_fva_brands", F.lit("fva"), "fva", percent_text("fva", 0)),
        build_bars(
            "error_contributor_brands",
            F.col("measure"),
            "share",
            percent_text("share", 2),
        ),
        build_bars(
            "over_forecast_brands", F.lit("bias"), "bias", percent_text("bias", 0)
        ),
        build_bars(
            "under_forecast_brands", F.lit("bias"), "bias", percent_text("bias", 0)
        ),
    ]
    return reduce(DataFrame.union, charts)


def exception_month_cells(
    unstable_items: DataFrame,
    error_increases: DataFrame,
    fidelity: DataFrame,
    run_date: date,
    settings: Settings,
) -> DataFrame:
    """Unpivot the fidelity and error-increase tables to one row per cell, with its month heading.

    A fidelity table only has columns for months in which one of its least stable items has a
    ``fidelity`` row, whether or not that item's forecast changed enough to be reported.
    """
    item_changes = fidelity.groupBy("portfolio_id", "item").agg(
        F.sum("fidelity").alias("moved"),
        F.collect_set(month_offset("month", run_date)).alias("at"),
    )
    top_items = top_k(
        item_changes, ["portfolio_id"], [F.desc("moved"), "item"], settings.table_length
    )
    offsets = F.sort_array(F.array_distinct(F.flatten(F.collect_list("at")))).alias(
        "offsets"
    )
    unstable_items = salted_join(
        unstable_items, top_items.groupBy("portfolio_id").agg(offsets), ["portfolio_id"]
    )

    def explode_months(
        name: str, df: DataFrame, offsets: Column, quantity: Column
    ) -> DataFrame:
        return df.select("*", F.posexplode(offsets).alias("position", "offset")).select(
            "portfolio_id",
            F.lit(name).alias("list_name"),
            "rank",
            "item",
            "level7",
            (F.col("position") + 1).alias("column_no"),
            F.add_months(F.lit(month_start(run_date)), "offset")
            .cast("string")
            .alias("heading"),
            quantity.cast("double").alias("quantity"),
        )

    forecast_change = F.array(*(f"m{offset}" for offset in FIDELITY_MONTHS.offsets()))[
        F.col("offset")
    ]
    abs_error = F.element_at(F.array("prior_abs_err", "last_abs_err"), F.col("offset"))
    return explode_months(
        "fidelity_items", unstable_items, F.col("offsets"), forecast_change
    ).union(
        explode_months(
            "error_increase_items", error_increases, F.lit([-2, -1]), abs_error
        )
    )


def union_lists(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lists, tagging rows with ``list_name`` and filling missing columns with nulls."""
    column_types = {name: dtype for df in lists.values() for name, dtype in df.dtypes}

    def align_schema(list_name: str, df: DataFrame) -> DataFrame:
        existing_cols = set(df.columns)
        columns = (
            c if c in existing_cols else f"CAST(NULL AS {dtype}) AS {c}"
            for c, dtype in column_types.items()
        )
        return df.selectExpr(f"'{list_name}' AS list_name", *columns)

    return reduce(DataFrame.union, (align_schema(*entry) for entry in lists.items()))


def max_list_bytes(unioned_lists: DataFrame, num_lists: int) -> Column:
    """Aggregate ``stacked_lists`` to a bound on one portfolio's part. No rank has over 3 rows."""
    return F.zeroifnull(
        F.max(estimate_row_bytes(unioned_lists)) * F.max("rank") * (3 * num_lists)
    )


def json_records(
    sections: Mapping[str, DataFrame], order_by: Sequence[str] = _RECORD_ORDER
) -> DataFrame:
    """Collect each section into a sorted array, with one row per portfolio, in a single shuffle.

    Sections must already be limited to report size, like the lists and the scored items' trend.
    """

    def to_records(name: str, df: DataFrame) -> DataFrame:
        fields = [column for column in df.columns if column != "portfolio_id"]
        sort_cols = [column for column in order_by if column in fields]
        return df.select("portfolio_id", with_sort_keys(sort_cols, fields).alias(name))

    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (to_records(name, df) for name, df in sections.items()),
    )
    return unioned.groupBy("portfolio_id").agg(
        *(collect_sorted_records(n).alias(n) for n in sections)
    )


def trend_json_records(item_months: DataFrame) -> DataFrame:
    """Serialize each portfolio's monthly item metrics to a JSON array sorted by month and item."""
    nested = json_records({"trend": item_months.select("portfolio_id", *TREND_FIELDS)})
    return nested.select(
        "portfolio_id",
        F.size("trend").cast("bigint").alias("record_count"),
        to_json_string("trend").alias("records"),
    )


def report_payloads(
    subscriptions: DataFrame,
    brand_levels: DataFrame,
    item_months: DataFrame,
    tables: Mapping[str, DataFrame],
    run_date: date,
    most_bytes: int | None = None,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build a self-contained ``document`` for each valid subscription, even if its scope is empty.

    Documents are never truncated: one that is too large for a row raises an error. Sizes are
    checked up front unless ``most_bytes``, an upper bound on document size, is within the limit.
    ``deal`` optionally repartitions the data while the trend is still sorted by item, which
    compresses better than sorting by month.
    """
    trend = item_months.select("portfolio_id", *TREND_FIELDS)
    if most_bytes is None or most_bytes > document_limit(subscriptions.sparkSession):
        _check_document_sizes([trend, *tables.values()])

    def build_table_struct(name: str) -> Column:
        columns = [
            column for column in tables[name].columns if column != "portfolio_id"
        ]
        return F.struct(
            F.lit(columns).alias("columns"), _coalesce_empty_array(name).alias("rows")
        ).alias(name)

    document = F.struct(
        report_title().alias("title"),
        "item_level",
        "brand_level",
        F.lit(run_date).alias("run_date"),
        "locations",
        "products",
        _coalesce_empty_array("trend").alias("trend"),
        *map(build_table_struct, tables),
    )
    joined = subscriptions.join(brand_levels, "portfolio_id", "left")
    # The trend dominates document size. Collect it separately to reuse its existing partitioning.
    trend_records = json_records(
        {"trend": trend}, ("item", "month") if deal else _RECORD_ORDER
    )
    for nested in (json_records(tables), trend_records) if tables else (trend_records,):
        joined = joined.join(nested.hint("merge"), "portfolio_id", "left")
    if deal:
        sort_by_month = "sort_array(transform(trend, r -> struct(r.month, r.item, r AS record))).record"
        joined = deal(joined).withColumn("trend", F.expr(sort_by_month))
    return joined.select("portfolio_id", document.alias("document"))


def document_index(documents: DataFrame, table_names: tuple[str, ...]) -> DataFrame:
    """Return each stored document as a JSON string, with its header fields and row counts."""
    table_row_count = sum(F.size(f"document.{name}.rows") for name in table_names)
    return documents.select(
        "portfolio_id",
        *(
            f"document.{name}"
            for name in ("title", "item_level", "brand_level", "run_date")
        ),
        F.size("document.trend").cast("bigint").alias("trend_rows"),
        table_row_count.cast("bigint").alias("table_rows"),
        to_json_string("document").alias("document"),
    )


def notification_outbox(
    subscriptions: DataFrame,
    summaries: Mapping[str, DataFrame],
    run_date: date,
    settings: Settings,
) -> DataFrame:
    """Build one message per valid subscription, with its recipients and summary metrics.

    ``message_id`` is stable across reruns of a month, so senders can use it as an idempotency key.
    """
    locations, products = (
        scope_label(name, settings.label_max_length, settings.label_values)
        for name in ("locations", "products")
    )
    run_month = month_start(run_date)
    subject = F.format_string(
        "[%s]-[%s %s]-%s",
        F.lit(settings.subject_tag),
        "locations",
        products,
        month_label(F.lit(run_month)),
    )
    return subscriptions.join(json_records(summaries), "portfolio_id", "left").select(
        "portfolio_id",
        F.concat_ws("/", F.lit(f"{run_month:%Y-%m}"), "portfolio_id").alias(
            "message_id"
        ),
        "sheet_name",
        empty_as_null("planner").alias("mail_to"),
        empty_as_null("modeller").alias("mail_cc"),
        subject.alias("subject"),
        F.concat(locations, F.lit("-"), products).alias("report_name"),
        *(_coalesce_empty_array(name).alias(name) for name in summaries),
    )


def _check_document_sizes(sections: Iterable[DataFrame]) -> None:
    row_sizes = (
        df.select("portfolio_id", estimate_row_bytes(df).alias("bytes"))
        for df in sections
    )
    document_sizes = (
        reduce(DataFrame.union, row_sizes).groupBy("portfolio_id").sum("bytes")
    )
    limit = document_limit(document_sizes.sparkSession)
    for portfolio_id, size_bytes in document_sizes.filter(
        F.col("sum(bytes)") > limit
    ).take(1):
        raise ValueError(
            f"the document of portfolio {portfolio_id} would take {size_bytes} bytes; give it a finer"
            f" report level, or raise {DOCUMENT_LIMIT_SETTING} above {limit}"
        )


def _coalesce_empty_array(array_col: str) -> Column:
    return F.coalesce(array_col, F.array())
