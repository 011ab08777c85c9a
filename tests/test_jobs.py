"""Tests that the extract store overwrites and reads only the requested datasets."""

import pytest
from demandlens.sources.stores import ExtractStore
from tests.builders import (
    make_conformed_extracts,
    make_extract_row,
    inputs,
    month,
    subscription,
    values,
)
from tests.compare import assert_same_rows

BIASED_EXTRACTS = [
    make_extract_row(item, offset, actual=100, l2_df=150, l2_stat=100)
    for item in "AB"
    for offset in (-3, -2, -1)
]


def read_stored_rows(store):
    return values(store.read(), "dataset", "month", "actual")


def test_datasets_are_written_overwritten_and_read_independently(spark, tmp_path):
    def make_extracts(datasets, offset):
        return make_conformed_extracts(
            spark, [make_extract_row("A", offset, dataset=name) for name in datasets]
        )

    datasets = ["", "007", "Main", "main", "main ", "é/=%"]
    store = ExtractStore(spark, str(tmp_path))
    store.write_datasets(make_extracts(datasets, -1))
    store.write_datasets(make_extracts(["main"], 0))
    assert values(store.read(), "dataset", "month") == [
        (n, month(-(n != "main"))) for n in datasets
    ]

    subscriptions = [
        subscription(dataset=name) for name in ("main ", "main ", "unknown", None)
    ]
    result_df = store.read_datasets(
        inputs(spark, subscriptions=subscriptions).subscriptions
    )
    assert (values(result_df, "dataset"), len(result_df.inputFiles())) == (["main "], 1)
