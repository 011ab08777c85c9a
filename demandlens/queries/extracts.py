"""Queries that extract warehouse demand data, load it into the extract store and validate it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.months import clock_time
from demandlens.functions.numbers import total
from demandlens.operators import extracts, warehouse
from demandlens.operators.periods import with_calendar_columns
from demandlens.plans import refresh
from demandlens.plans.loads import CsvLoad, load_csv_extracts
from demandlens.queries.common import FIRST_PULL, RUN_DATE, read_extracts
from demandlens.schemas import EXTRACT_COLUMNS, LEVELS, NUMERIC_COLUMNS, STAR_KEYS
from demandlens.sources.dated import DatedTable, write_in_time_order
from demandlens.sources.inputs import Inputs
from demandlens.sources.stores import ExtractStore
from demandlens.sources.workspace import new_shared_path


def star_join_rows(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join the facts in the standard extract range to their product and location attributes."""
    inputs = Inputs(spark, folder)
    date_range = warehouse.standard_range(run_date)
    facts = inputs.dated("warehouse_facts").around("sales_date", [date_range])
    facts = facts.filter(warehouse.sold_between(*date_range))
    joined = warehouse.star_join(facts, refresh.open_dimensions(inputs))
    return joined.select(*STAR_KEYS, *LEVELS, "month", *NUMERIC_COLUMNS)


def star_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts and orders per month that the warehouse joins silently drop or duplicate."""
    tables = ("warehouse_facts", "dim_product", "dim_location", "dim_matrix")
    inputs = Inputs(spark, folder).check(*tables)
    return warehouse.star_join_audit(*(getattr(inputs, name) for name in tables))


def demand_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fresh extract per dataset by aggregating facts by geography, product and month."""
    inputs = Inputs(spark, folder)
    return refresh.pull_extracts(
        inputs.dated("warehouse_facts"), *refresh.open_star(inputs)
    )


def refresh_reconciliation(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Dry-run a refresh and report which months it would add, replace, keep or drop."""
    inputs = Inputs(spark, folder).check("warehouse_facts", "demand_extracts")
    fresh = refresh.pull_extracts(
        inputs.dated("warehouse_facts"), *refresh.open_star(inputs)
    )
    stored = extracts.conform(inputs.demand_extracts)
    return warehouse.reconcile_refresh(stored, fresh, inputs.extract_specs, run_date)


def extract_refresh_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build an extract store from the stored extracts, refresh it and return its contents."""
    store_path = new_shared_path(spark, "extracts")
    return refresh.refresh_extracts(Inputs(spark, folder), run_date, store_path).read()


def incremental_refresh_job(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    first_pull: datetime = FIRST_PULL,
) -> DataFrame:
    """Refresh a store as of ``first_pull``, then with all facts, and flag the rewritten months."""
    inputs = Inputs(spark, folder)
    store_path = new_shared_path(spark, "extracts")
    tables = ("extract_specs", "dim_product", "dim_location", "dim_matrix")
    initial_facts = inputs.warehouse_facts.filter(
        F.col("loaded_at") < clock_time(first_pull.isoformat())
    )
    initial_inputs = Inputs(
        spark,
        warehouse_facts=initial_facts,
        **{name: getattr(inputs, name) for name in tables},
    )
    initial_versions = refresh.refresh_extracts(
        initial_inputs, run_date, store_path
    ).versions

    store = refresh.refresh_extracts(inputs, run_date, store_path)
    is_rewritten = store.falls_in(
        p for p, _ in store.versions.items() - initial_versions.items()
    )
    by_month = store.read().groupBy("dataset", "month", is_rewritten.alias("rewritten"))
    return by_month.agg(
        F.count("*").alias("row_count"), total("actual").alias("actual")
    )


def late_month_reload(
    spark: SparkSession, folder: str, first_pull: datetime = FIRST_PULL
) -> DataFrame:
    """Compare each dataset and month as of ``first_pull`` and after loading late-arriving facts."""
    inputs = Inputs(spark, folder)
    return _reload_and_compare(inputs, inputs.dated("warehouse_facts"), first_pull)


def sorted_facts_reload_job(
    spark: SparkSession, folder: str, first_pull: datetime = FIRST_PULL
) -> DataFrame:
    """Like ``late_month_reload``, but sort the facts by time first to enable file skipping."""
    inputs = Inputs(spark, folder)
    path = new_shared_path(spark, "facts")
    facts = write_in_time_order(inputs.warehouse_facts, path, "sales_date", "loaded_at")
    return _reload_and_compare(inputs, facts, first_pull)


def _reload_and_compare(
    inputs: Inputs, facts: DatedTable, first_pull: datetime
) -> DataFrame:
    star_inputs = refresh.open_star(inputs)
    store = ExtractStore(inputs.spark, new_shared_path(inputs.spark, "extracts"))
    in_first_pull = F.col("loaded_at") < clock_time(first_pull.isoformat())
    refresh.reload_late_months(facts.rows.filter(in_first_pull), *star_inputs, store)
    key_cols = ["dataset", "month"]
    before = store.read().groupBy(*key_cols).agg(total("actual").alias("actual_before"))

    reloaded_partitions = refresh.reload_late_months(facts, *star_inputs, store)
    after = (
        store.read()
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"), total("actual").alias("actual_after"))
    )
    return after.join(before, key_cols, "left").select(
        *key_cols,
        store.falls_in(reloaded_partitions).alias("reloaded"),
        "row_count",
        F.zeroifnull("actual_before").alias("actual_before"),
        "actual_after",
    )


def late_posting_profile(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Profile the late orders each monthly review missed, to size the refresh lookback window."""
    return warehouse.late_posting_profile(
        Inputs(spark, folder).warehouse_facts, run_date
    )


def conform_extracts(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stored extracts with cleaned numeric values and run-relative calendar columns."""
    return with_calendar_columns(
        read_extracts(spark, folder).select(*EXTRACT_COLUMNS), run_date
    )


def subscribed_extract_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts into a store, then summarise only the subscribed datasets by month."""
    inputs = Inputs(spark, folder).check("demand_extracts", "subscriptions")
    store = refresh.open_store(inputs, new_shared_path(spark, "extracts"))
    return extracts.summarize_months(store.read_datasets(inputs.subscriptions))


def extract_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing, invalid, zero and negative values per dataset and numeric column."""
    return extracts.quality_profile(Inputs(spark, folder).demand_extracts)


def csv_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input CSV files and return the well-formed lines as typed extract rows."""
    return _load_csv(spark, folder).rows.read()


def csv_extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined CSV lines the sender must correct, each with its rejection reason."""
    return _load_csv(spark, folder).quarantine.read()


def _load_csv(spark: SparkSession, folder: str) -> CsvLoad:
    return load_csv_extracts(
        Inputs(spark, folder).extract_csv_lines, new_shared_path(spark, "csv-load")
    )
