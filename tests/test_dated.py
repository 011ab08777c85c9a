"""File pruning on min/max timestamps in Parquet footers never drops matching rows."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandlens import schemas
from demandlens.sources import footers
from demandlens.sources.dated import DatedTable, write_in_time_order
from demandlens.sources.files import get_input_files
from demandlens.sources.inputs import Inputs
from tests.builders import (
    STAR_DIMENSIONS,
    make_arrow_table,
    make_fact_row,
    inputs,
    month,
    values,
)

MARCH = (date(2024, 3, 1), date(2024, 3, 31))


def write_timestamps(
    file: Path, *timestamps: str | None, unit: str = "us", **options
) -> None:
    parsed = [ts and datetime.fromisoformat(ts) for ts in timestamps]
    file.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"at": pa.array(parsed, pa.timestamp(unit))}), file, **options
    )


def dated(spark, table_dir: Path) -> DatedTable:
    return DatedTable(
        spark.read.schema("at timestamp_ntz").parquet(str(table_dir)), str(table_dir)
    )


def get_input_file_names(df) -> set[str]:
    return {Path(file).name for file in get_input_files(df)}


class Warehouse:
    """A fact table directory that tests populate one file at a time."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.files = base_dir / "warehouse_facts.parquet"
        self.files.mkdir()

    def deliver(self, name: str, *facts: dict) -> None:
        pq.write_table(
            make_arrow_table(schemas.WAREHOUSE_FACTS, facts), self.files / name
        )

    def wipe_rows(self, name: str) -> None:
        """Simulate corruption by zeroing the data pages: the footer stays valid, but row reads fail."""
        content = (self.files / name).read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        corrupted = (
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        (self.files / name).write_bytes(corrupted)

    def inputs(self) -> Inputs:
        dimensions = inputs(self.spark, **STAR_DIMENSIONS)
        return Inputs(
            self.spark,
            str(self.files.parent),
            **{n: getattr(dimensions, n) for n in STAR_DIMENSIONS},
        )


@pytest.mark.parametrize("on_executors", [False, True])
def test_prunes_files_only_when_statistics_rule_out_matches(
    spark, tmp_path, monkeypatch, on_executors
):
    if on_executors:
        monkeypatch.setattr(footers, "FILES_PER_TASK", 4)
        monkeypatch.setattr(
            footers, "_through_hadoop", Mock(side_effect=AssertionError)
        )
    write_timestamps(tmp_path / "before", "1969-12-31", "2024-02-29 23:59:59.999999")
    write_timestamps(tmp_path / "first [1] %20", "2024-03-01", None, row_group_size=1)
    write_timestamps(tmp_path / "last", "2024-03-31 23:59:59.999999")
    write_timestamps(tmp_path / "after", None, "2024-04-01", row_group_size=1)
    write_timestamps(tmp_path / "across", "2024-05-01", "2024-01-01")
    write_timestamps(tmp_path / "millis", "2024-03-15", unit="ms")
    write_timestamps(tmp_path / "undated", None, None)
    write_timestamps(tmp_path / "unstated", "2020-01-01", write_statistics=False)

    table = dated(spark, tmp_path)
    march_df = table.around("at", [MARCH])
    assert get_input_file_names(march_df) == {
        "first [1] %20",
        "last",
        "across",
        "millis",
        "unstated",
    }
    assert march_df.count() == 7
    open_ended_df = table.around("at", [("2024-03-31 23:59:59.999999", None)])
    assert get_input_file_names(open_ended_df) == {
        "last",
        "after",
        "across",
        "unstated",
    }
    assert get_input_file_names(table.around("at", [(None, date(1969, 12, 31))])) == {
        "before",
        "unstated",
    }
    assert table.around("at", []).collect() == []


def test_pruning_preserves_matching_rows_for_random_date_ranges(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    timestamps = sorted(start + timedelta(hours=rng.randrange(2400)) for _ in range(60))
    for i in range(0, 60, 5):
        write_timestamps(tmp_path / f"part{i}", *map(str, timestamps[i : i + 5]))
    table = dated(spark, tmp_path)
    for _ in range(5):
        days = [ts.date() for ts in rng.sample(timestamps, 2)]
        actual = values(table.around("at", [(day, day) for day in days]), "at")
        assert len(actual) < len(timestamps)
        assert [ts for ts in actual if ts.date() in days] == [
            ts for ts in timestamps if ts.date() in days
        ]


def test_pruning_preserves_partition_columns(spark, tmp_path):
    write_timestamps(tmp_path / "site=a" / "part", "2024-03-02")
    write_timestamps(tmp_path / "site=b" / "part", "2024-04-02")
    assert values(dated(spark, tmp_path).around("at", [MARCH]), "site") == ["a"]


def test_overriding_table_disables_its_file_pruning(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.deliver("old", make_fact_row(-3, 1))
    original = warehouse.inputs().check("warehouse_facts")
    assert (
        original.with_tables(dim_matrix=original.dim_matrix)
        .dated("warehouse_facts")
        .path
    )
    overridden = original.with_tables(
        warehouse_facts=original.warehouse_facts.filter("actual > 1")
    )
    assert overridden.with_tables().dated("warehouse_facts").path is None


def test_sorted_write_splits_skewed_timestamp_and_clusters_months(spark, tmp_path):
    skewed_rows = [make_fact_row(-1, i) for i in range(600)]
    other_rows = [
        make_fact_row(offset, i) for offset in range(-7, -1) for i in range(100)
    ]
    tables = inputs(
        spark,
        warehouse_facts=[
            *skewed_rows,
            *other_rows,
            make_fact_row(0, 1, sales_date=None),
        ],
    )
    sorted_table = write_in_time_order(
        tables.warehouse_facts,
        str(tmp_path / "sorted"),
        "sales_date",
        "loaded_at",
        file_rows=200,
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("sorted/*.parquet")
    ]
    assert sum(row_counts) == 1201 and max(row_counts) <= 200
    assert (
        len(
            get_input_file_names(
                sorted_table.around("sales_date", [(month(-4), month(-4))])
            )
        )
        <= 3
    )
