"""Tests that curriculum mixing meets each source's word target and follows its schedule."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.errors import PySparkException

from demandlens.llm import queries
from demandlens.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    training_order,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    )


def make_schedules(spark, **knots):
    return spark.createDataFrame(
        list(knots.items()), "source string, schedule array<double>"
    )


def assert_near_targets(rows: list) -> None:
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in rows
    )


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate words by weight, capping sources at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        allocations = {source: scale * weights[source] for source in uncapped}
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in uncapped if allocations[s] > 3 * sizes[s]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_plan_matches_sequential_reference_on_random_corpus(spark):
    rng = random.Random(1)
    times = np.linspace(0, 1, 120_001)
    counts = dict(zip("abcdef", (1, 4, 15, 40, 90, 300)))
    rows = [
        (s, "w " * rng.randrange(1, 900)) for s, n in counts.items() for _ in range(n)
    ]
    rows.append(("f", "w " * 150_000))
    knots = {
        s: [rng.uniform(0.5, 5) for _ in range(rng.randrange(2, 6))] for s in counts
    }
    docs = table(spark, [(n, *row) for n, row in enumerate(rows)])
    plan = plan_curriculum(docs, make_schedules(spark, **knots)).collect()

    sizes = {
        s: sum(len(text.split()) for source, text in rows if source == s)
        for s in counts
    }
    midpoints = (times[1:] + times[:-1]) / 2
    rates = {
        s: np.interp(midpoints, np.linspace(0, 1, len(weights)), weights)
        for s, weights in knots.items()
    }
    targets = reference_targets(
        sizes, {source: rate.mean() for source, rate in rates.items()}
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert_near_targets(plan)
    for source, target in targets.items():
        cumulative_target = (
            target * np.append(0, rates[source].cumsum()) / rates[source].sum()
        )
        sampled_rows = [row for row in plan if row.source == source and row.positions]
        occurrences = sorted(
            (position, row.doc_id) for row in sampled_rows for position in row.positions
        )
        word_offset = 0
        for occurrence, row in zip(
            occurrences, cycle(sorted(sampled_rows, key=lambda row: row.positions[0]))
        ):
            assert occurrence == (
                pytest.approx(
                    np.interp(word_offset + row.size / 2, cumulative_target, times)
                ),
                row.doc_id,
            )
            word_offset += row.size


def test_redistributes_excess_from_capped_sources(spark, spark_without_broadcasts):
    # Source weights in code-point order are 5, 2, 1, 5, 2. Excess from "B" pushes "a" over its cap.
    rows = [
        (1, "B", "w " * 10),
        (2, "a", "w\x0bw w " * 40),
        (3, "é", None),
        (4, "é", ""),
    ]
    rows += [(5, "z", "w " * 10)] * 40 + [(None, None, f"{n} " * 10) for n in range(51)]
    plans = []
    for session, input_rows in ((spark, rows), (spark_without_broadcasts, rows[::-1])):
        docs = table(session, input_rows)
        plans.append(
            plan_curriculum(docs, assign_schedules_round_robin(docs)).collect()
        )
    expected = {"B": 30, "a": 240, "é": 0, "z": 730 / 3, None: 2 * 730 / 3}
    assert {row.source: row.target for row in plans[0]} == pytest.approx(expected)
    assert len(plans[0]) == len(rows) and Counter(map(str, plans[0])) == Counter(
        map(str, plans[1])
    )
    assert_near_targets(plans[0])
    assert_conflicting_columns_preserved(plans[0], "size")


def test_positions_follow_inverse_cdf_of_schedule(spark):
    sources = ("rising", "late", "flat", "unscheduled")
    docs = table(
        spark, [(n, source, "w " * 3000) for n in range(40) for source in sources]
    )
    schedules = make_schedules(
        spark, rising=[0.0, 2.0], late=[0.0, 0.0, 4.0], flat=[1.0]
    )
    ordered_rows = training_order(plan_curriculum(docs, schedules, share=1.5)).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    quantiles = [(n + 0.5) / 80 for n in range(80)]
    positions = {
        source: [row.position for row in ordered_rows if row.source == source]
        for source in sources
    }
    assert (
        positions["flat"] == pytest.approx(quantiles) and not positions["unscheduled"]
    )
    assert positions["rising"] == pytest.approx([q**0.5 for q in quantiles])
    assert positions["late"] == pytest.approx([(1 + q**0.5) / 2 for q in quantiles])
    assert [row.epoch for row in ordered_rows if row.source == "flat"] == [0] * 40 + [
        1
    ] * 40


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="one schedule"):
        plan_curriculum(
            table(spark, [(1, "a", "w")]), make_schedules(spark, a=[1.0, -1.0])
        )


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [])
    assert (
        training_order(
            plan_curriculum(docs, assign_schedules_round_robin(docs))
        ).collect()
        == []
    )


def test_curriculum_mix_query_allocates_full_word_budget(spark, sample_tables):
    mix = queries.curriculum_mix(spark, sample_tables).collect()
    docs = queries.read_table(spark, sample_tables, "documents").collect()
    sizes = {doc.doc_id: len(doc.text.encode().split()) for doc in docs}
    assert len(mix) == len(docs) and {row.doc_id: row.size for row in mix} == sizes
    targets = {row.source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert_near_targets(mix)
