"""Mixing sources by weights that change during training, with built-in functions only.

Training time runs from 0 to 1. A source's *schedule* lists its weight at evenly spaced times, with
straight lines in between. The area under it decides how many words the source gives, and the area
up to a time how many of them are due by then. Inverting that gives each document its position.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.rows import content_hash, pack_rows, stash, unpack_rows, word_count
from demandlens.operators.joins import lookup_join, measure, null_safe_join
from demandlens.operators.ranking import with_rank

MAX_EPOCHS = 3

# Schedules with mean weights 5, 2 and 1: bulk text fades, and scarce text is saved for the end.
DEFAULT_SCHEDULES = ((6.0, 5.5, 3.0), (2.0,), (0.5, 0.5, 2.5))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: tuple = DEFAULT_SCHEDULES
) -> DataFrame:
    """Deal the schedules to the sources in turn, in code-point order and with null last."""
    sources = with_rank(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    choices = F.array(*(F.lit(list(schedule)) for schedule in schedules))
    return sources.select(
        "source", choices[(F.col("rank") - 1) % len(schedules)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and the training ``positions``.

    ``schedules`` has one row of ``source`` and ``schedule`` for each source to be used; null is a
    source like any other. Sizes are the ``word_count`` of the text, unless ``size`` gives another
    measure. The sources share ``share`` times the corpus's size. None gives more than
    ``max_epochs`` times its own size; the others make up for it by weight, as far as they can.

    Each source is read round and round in a fixed shuffled order, and a document is taken whole
    whenever its middle comes before the target. So a source misses its target by at most half a
    document. Null and empty texts are never taken. Repeated rows follow one another.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    rows = _assign_strata(docs, word_count("text") if size is None else size, seed)
    strata = stash(_stratum_offsets(rows), "strata")
    sources = strata.select("source", "source_size").distinct()
    sources = _allocate_source_budgets(sources, schedules, share, max_epochs)
    plan = null_safe_join(strata, sources, ["source"], "inner").drop("source")

    size, target = F.col("size"), F.col("target")
    in_order = Window.partitionBy("stratum").orderBy("draw", content_hash())
    so_far = F.sum(size).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.join(plan.hint("merge"), "stratum")
    rows = rows.withColumn("middle", F.col("offset") + so_far - size / 2)
    middles = F.array(
        *(F.col("middle") + n * F.col("source_size") for n in range(max_epochs))
    )
    due = F.filter(middles, lambda middle: (middle < target) & (size > 0))
    return unpack_rows(
        rows.withColumn(
            "positions",
            F.transform(due, lambda middle: _invert_schedule_cdf(middle / target)),
        ),
        size=size,
        source_size=F.col("source_size"),
        target=target,
        taken=size * F.size("positions"),
        positions=F.col("positions"),
    )


def training_order(planned: DataFrame) -> DataFrame:
    """One row for each ``epoch`` in which a planned document is read, sorted by ``position``."""
    visits = pack_rows(planned, F.posexplode("positions").alias("epoch", "position"))
    ordered = visits.orderBy("position", "row.source", "row.doc_id")
    return unpack_rows(ordered, epoch=F.col("epoch"), position=F.col("position")).drop(
        "positions"
    )


def _assign_strata(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    """Deal a source's n documents into √n strata, which bounds every running total."""
    strata = F.ceil(F.sqrt(F.count("*"))).alias("strata")
    (sources,) = measure(stash(docs.groupBy("source").agg(strata), "sources"))
    rows = pack_rows(docs, "source", F.zeroifnull(size).cast("bigint").alias("size"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
    rows = lookup_join(rows, sources, ["source"], count_keys_in=docs, match_nulls=True)
    stratum = F.struct("source", F.pmod("draw", "strata").alias("number"))
    return rows.select("row", "size", "draw", stratum.alias("stratum"))


def _stratum_offsets(rows: DataFrame) -> DataFrame:
    """For each stratum, the size of its source and of that source's earlier strata."""
    strata = rows.groupBy("stratum").agg(F.sum("size").alias("size"))
    source = Window.partitionBy("stratum.source")
    return strata.select(
        "stratum",
        "stratum.source",
        (F.sum("size").over(source.orderBy("stratum.number")) - F.col("size")).alias(
            "offset"
        ),
        F.sum("size").over(source).alias("source_size"),
    )


def _allocate_source_budgets(
    sources: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources, each up to its cap, fill the budget."""
    weight = F.coalesce("weight", F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    sources = stash(
        null_safe_join(sources, _integrate_schedules(schedules), ["source"], "left"),
        "sources",
    )
    level = 0.0
    while True:
        is_full = (weight > 0) & (cap <= level * weight)
        size, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, cap).otherwise(0)),
            F.sum(F.when(~is_full, weight).cast("decimal(38, 18)")),
        ).first()
        raised = (
            (share * size - settled) / float(open_weight) if open_weight else math.inf
        )
        if raised <= level:
            break
        level = raised
    target = F.when(weight > 0, F.least(cap, level * weight)).otherwise(0.0)
    return sources.select("source", "knots", "areas", target.alias("target"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Each schedule's ``knots``, the ``areas`` up to each of them, and its mean ``weight``."""
    given = F.col("schedule").cast("array<double>")
    is_valid = (F.size(given) > 0) & F.forall(
        given, lambda knot: (knot >= 0) & (knot < math.inf)
    )
    knots = F.when(F.size(given) == 1, F.concat(given, given)).otherwise(given)
    complaint = F.raise_error(
        "each source needs one schedule of finite weights of at least 0"
    )
    single = schedules.groupBy("source").agg(
        F.when(F.min("schedule") == F.max("schedule"), F.min("schedule")).alias(
            "schedule"
        )
    )

    def extended(areas: Column, knot: Column) -> Column:
        trapezoid = (F.col("knots")[knot - 1] + F.col("knots")[knot]) / 2
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    segments = F.size("knots") - 1
    return (
        single.select(
            "source", F.when(is_valid, knots).otherwise(complaint).alias("knots")
        )
        .withColumn(
            "areas", F.aggregate(F.sequence(F.lit(1), segments), F.lit([0.0]), extended)
        )
        .withColumn("weight", F.element_at("areas", -1) / segments)
    )


def _invert_schedule_cdf(progress: Column) -> Column:
    """The time at which the area under the schedule reaches this share of the whole."""
    knots, areas = F.col("knots"), F.col("areas")
    area = progress * F.element_at(areas, -1)
    segments = F.size(knots) - 1
    segment = F.size(F.filter(areas, lambda reached: reached < area)) - 1
    rest = area - areas[segment]
    start = knots[segment]
    reached = F.sqrt(
        F.greatest(start**2 + 2 * (knots[segment + 1] - start) * rest, F.lit(0.0))
    )
    return (segment + 2 * rest / (start + reached)) / segments
