"""Turning multi-party dialogues into chat training text, with built-in functions only.

Every participant gets a rendering of their own, in which they are the assistant and the others are
named users. The mask covers what the assistant says, so each spoken turn is learnt exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.rows import null_as_empty, stash
from demandlens.operators.joins import lookup_join, measure, salted_join
from demandlens.operators.ranking import with_running_total

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"

# What orders a dialogue's messages.
_MESSAGE_FIELDS = ("turn", "draw", "speaker", "text")

# How a name is written without white space, such that different names stay different.
_NAME_ESCAPES = {
    "\\": r"\\",
    "_": r"\_",
    " ": "_",
    "\t": r"\t",
    "\n": r"\n",
    "\v": r"\v",
    "\f": r"\f",
    "\r": r"\r",
}


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a message. Inside a text or name, they get a backslash as second sign."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """The text in a form that cannot pass for a marker."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``text`` and the speaker once for each ``perspective``.

    A row has the rendered ``text``, its ``n_turns``, and ``loss_mask``: the ranges ``[first, end)``
    of code points that hold the perspective's own words and their end markers. It holds the whole
    dialogue as ``part`` 0, whatever the turn numbers. Only ``turns_per_part`` cuts a dialogue that
    has more turns than that; each later part then opens with the system turns of the first.

    ``system`` is no participant: its turns are context for all, and a dialogue of nothing else has
    no rendering. A null speaker is ``unknown``, a null text is empty, and turns with a null
    ``conv_id`` form one dialogue. A null turn comes first, turns with equal numbers are put in an
    order that depends only on their content, and a repeated row counts once. Texts may have any
    length, other columns are ignored, and an empty table gives no rows.
    """
    messages = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defused(null_as_empty("text")).alias("text"),
    ).withColumn("draw", F.crc32(F.concat_ws(":", "speaker", "text").cast("binary")))
    views = (
        _group_conversations(messages)
        if turns_per_part is None
        else _chunk_conversations(messages, turns_per_part)
    )

    views = views.withColumn(
        "pieces", F.transform("messages", lambda m: _render_message(m, template))
    )
    whole = F.transform(
        "pieces", lambda piece: F.concat(piece.header, piece.body, F.lit("\n"))
    )
    return views.select(
        "conv_id",
        "perspective",
        "part",
        F.size("pieces").alias("n_turns"),
        F.array_join(whole, "").alias("text"),
        _loss_mask(F.col("pieces")).alias("loss_mask"),
    )


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_MESSAGE_FIELDS))).alias("messages")


def _group_conversations(messages: DataFrame) -> DataFrame:
    """Each dialogue's ``messages``, once for every ``perspective``."""
    participants = F.array_remove(F.array_distinct("messages.speaker"), SYSTEM_ROLE)
    dialogues = messages.groupBy("conv_id").agg(
        _collect_sorted_messages(), F.lit(0).cast("bigint").alias("part")
    )
    return dialogues.withColumn("perspective", F.explode(participants))


def _chunk_conversations(messages: DataFrame, limit: int) -> DataFrame:
    """Like ``_whole``, but no task gathers a long dialogue or renders all its perspectives."""
    key = ["conv_id"]
    long = messages.groupBy(*key).count().filter(F.col("count") > limit).select(*key)
    if (long := stash(long, "long-dialogues")).isEmpty():
        return _group_conversations(messages)
    (long,) = measure(long)
    brief, lengthy = (
        lookup_join(messages, long, key, how, messages, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    counted = with_running_total(lengthy.distinct(), key, _MESSAGE_FIELDS, F.lit(1))
    cut = stash(
        counted.withColumn("part", F.expr(f"total_before div {limit}")), "parts"
    )

    is_prompt = (F.col("part") == 0) & (F.col("speaker") == SYSTEM_ROLE)
    prompts = (
        cut.filter(is_prompt)
        .groupBy(*key)
        .agg(_collect_sorted_messages())
        .toDF(*key, "prompt")
    )
    parts = cut.groupBy(*key, "part").agg(_collect_sorted_messages())
    parts = salted_join(parts, prompts, key, "left", match_nulls=True)
    prompted = F.when(F.col("part") > 0, F.concat("prompt", "messages"))
    parts = parts.select(
        *key, "part", F.coalesce(prompted, "messages").alias("messages")
    )

    speakers = (
        cut.filter(F.col("speaker") != SYSTEM_ROLE).select(*key, "speaker").distinct()
    )
    views = salted_join(
        parts, speakers.toDF(*key, "perspective"), key, match_nulls=True
    )
    return _group_conversations(brief).unionByName(
        views.repartition(*key, "part", "perspective")
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    is_own = message.speaker == F.col("perspective")
    name = message.speaker
    for plain, escaped in _NAME_ESCAPES.items():
        name = F.replace(name, F.lit(plain), F.lit(escaped))
    role = (
        F.when(is_own, "assistant")
        .when(message.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(F.concat(F.lit("user name="), template.defused(name)))
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("header"),
        F.concat(message.text, F.lit(template.end)).alias("body"),
        is_own.alias("is_own"),
    )


def _loss_mask(pieces: Column) -> Column:
    def advance(state: Column, piece: Column) -> Column:
        first = state.length + F.length(piece.header)
        end = first + F.length(piece.body)
        grown = F.array_append(
            state.ranges, F.struct(first.alias("first"), end.alias("end"))
        )
        ranges = F.when(piece.is_own, grown).otherwise(state.ranges)
        return F.struct((end + 1).alias("length"), ranges.alias("ranges"))

    none = F.array().cast("array<struct<first int, end int>>")
    start = F.struct(F.lit(0).alias("length"), none.alias("ranges"))
    return F.aggregate(pieces, start, advance).ranges
