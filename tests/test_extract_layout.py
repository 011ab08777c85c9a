"""Rows of the same series stay colocated when written to the extract store."""

import re
from demandlens.sources.stores import ExtractStore
from tests.builders import (
    make_conformed_extracts,
    make_extract_row,
    inputs,
    month,
    values,
)


def test_months_of_same_year_are_written_by_one_task(spark, tmp_path):
    session = spark.newSession()
    offsets = range(-8, 4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = ExtractStore(session, str(tmp_path))
    store.write_datasets(
        make_conformed_extracts(
            session,
            [make_extract_row("A", offset, actual=offset) for offset in offsets],
        )
    )
    task_ids = [
        re.search(r"/part-(\d+)", file)[1] for file in store.read().inputFiles()
    ]
    assert (len(task_ids), len(set(task_ids))) == (12, 1)
    assert values(store.read(), "month", "actual") == [
        (month(offset), offset) for offset in offsets
    ]
