"""Tests for Spark job counts when publishing a review, and for report click attribution."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from demandlens.operators import presentation, usage
from demandlens.queries.reports import portfolio_report_job
from demandlens.sources.table import Table
from demandlens.sources.workspace import materialize_with_metrics
from tests.builders import (
    frame,
    inputs,
    make_interaction,
    month,
    subscription,
    values,
)
from tests.effort import spark_jobs


@pytest.fixture
def opened_files(monkeypatch) -> set[str]:
    """Record the input files of every subsequent ``Table.read`` call."""
    files, original_read = set(), Table.read

    def spy_read(*args):
        df = original_read(*args)
        files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    return files


@pytest.mark.parametrize(("count", "wanted"), [(5, [10, 4]), (0, [0, 0])])
def test_materialize_collects_metrics_in_the_write_job(spark, count, wanted):
    with spark_jobs(spark) as jobs:
        materialized_df, *metrics = materialize_with_metrics(
            spark.range(count), "ids", F.sum("id"), F.max("id")
        )
    assert (metrics, len(jobs), materialized_df.count()) == (wanted, 1, count)


def test_full_report_runs_fewer_than_100_spark_jobs(spark, sample_tables, monkeypatch):
    monkeypatch.delattr(presentation, "_check_document_sizes")
    with spark_jobs(spark) as jobs:
        assert portfolio_report_job(spark, sample_tables).collect()
    assert 0 < len(jobs) < 100


def test_clicks_are_attributed_to_every_portfolio_with_matching_title(either_spark):
    click = {"event_type": "click", "catalog_number": "A"}
    events = [make_interaction(n, "2024-09-01", **click) for n in (1, 1, 2)]
    invalid_fields = {
        3: {"event_type": "Click"},
        4: {"catalog_number": None},
        5: {"title": None},
    }
    events += [
        make_interaction(n, "2024-09-01", **click | fields)
        for n, fields in invalid_fields.items()
    ]
    subscriptions = [
        subscription(1),
        subscription(2),
        subscription(3, products="tools"),
    ]
    tables = inputs(
        either_spark, report_interactions=events, subscriptions=subscriptions
    )
    clicks_df = usage.count_item_clicks(
        tables.report_interactions, tables.subscriptions
    )
    assert values(clicks_df, *clicks_df.columns) == [(1, "A", 2), (2, "A", 2)]
