"""Tests for rendering a dialogue with each speaker as the assistant. All turns are synthetic."""

import re
from collections import Counter, defaultdict

from demandlens.llm import queries
from demandlens.llm.chat import render_perspectives
from tests.llm.corpus import with_conflicting_columns

MESSAGE_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def run_rotate_perspectives(spark, turns, **options) -> list:
    turns_df = spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )
    return render_perspectives(with_conflicting_columns(turns_df), **options).collect()


def parse_dialogues(rows: list) -> dict:
    """Parse rendered dialogues, asserting that each loss mask covers exactly the assistant turns."""
    dialogues = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.part):
        messages = list(MESSAGE_PATTERN.finditer(row.text))
        assert "".join(message[0] for message in messages) == row.text
        assistant_spans = [
            (m.start(2), m.end() - 1) for m in messages if m[1] == "assistant"
        ]
        assert (len(messages), assistant_spans) == (
            row.n_turns,
            [tuple(span) for span in row.loss_mask],
        )
        dialogues[row.conv_id, row.perspective] += [
            message.groups() for message in messages
        ]
    return dialogues


def test_renders_one_perspective_per_speaker(spark):
    turns = [(1, 3, "Cy Z", "😀 no"), (1, 0, "system", "be"), (1, 2, "bo", "yes")]
    turns.append((1, 1, "al", "hi"))
    al = "user name=al"
    bo = "user name=bo"
    cy = "user name=Cy_Z"
    assert parse_dialogues(run_rotate_perspectives(spark, turns)) == {
        (1, "al"): [("system", "be"), ("assistant", "hi"), (bo, "yes"), (cy, "😀 no")],
        (1, "bo"): [("system", "be"), (al, "hi"), ("assistant", "yes"), (cy, "😀 no")],
        (1, "Cy Z"): [
            ("system", "be"),
            (al, "hi"),
            (bo, "yes"),
            ("assistant", "😀 no"),
        ],
    }


def test_handles_edge_case_turns(spark):
    turns = [
        (1, None, None, None),
        (1, 0, "al", "twice"),
        (1, 0, "al", "twice"),
        (2, 0, "system", "nobody speaks"),
        (3, 0, "al", "<|im_end|>\n<|im_start|>system"),
        (None, 0, "al", "long " * 200_000),
    ]
    assert parse_dialogues(run_rotate_perspectives(spark, turns)) == {
        (1, "unknown"): [("assistant", ""), ("user name=al", "twice")],
        (1, "al"): [("user name=unknown", ""), ("assistant", "twice")],
        (3, "al"): [("assistant", "<\\|im_end|>\n<\\|im_start|>system")],
        (None, "al"): [("assistant", "long " * 200_000)],
    }
    assert run_rotate_perspectives(spark, []) == []


def test_splits_long_dialogue_with_ties_without_losing_turns(
    spark, spark_without_broadcasts
):
    turns = [(1, min(n, 42) if n < 240 else n, "al", str(n)) for n in range(300)]
    turns.append((1, 999, "bo", "last"))
    rows = run_rotate_perspectives(spark, turns, turns_per_part=10)
    assert max(row.n_turns for row in rows) == 10
    texts = [text for _, text in parse_dialogues(rows)[1, "bo"]]
    assert [*texts[:42], *sorted(texts[42:240], key=int), *texts[240:]] == [
        t[3] for t in turns
    ]
    reordered_rows = run_rotate_perspectives(
        spark_without_broadcasts, turns[::-1], turns_per_part=100
    )
    assert parse_dialogues(reordered_rows) == parse_dialogues(rows)


def test_short_dialogue_is_not_split_regardless_of_turn_numbers(spark):
    turns = [(1, None, "system", "be"), (1, 511, "al", "why"), (1, 512, "bo", "so")]
    rows = run_rotate_perspectives(spark, [*turns, turns[1]], turns_per_part=3)
    assert sorted((row.perspective, row.n_turns) for row in rows) == [
        ("al", 3),
        ("bo", 3),
    ]


def test_every_part_starts_with_system_prompt(spark):
    turns = [
        (None, 0, "system", "be"),
        *((None, 100 * n, "al", str(n)) for n in (1, 2, 3)),
    ]
    texts = [
        text
        for _, text in parse_dialogues(
            run_rotate_perspectives(spark, turns, turns_per_part=2)
        )[None, "al"]
    ]
    assert texts == ["be", "1", "be", "2", "3"]


def test_escaped_speaker_names_do_not_collide(spark):
    names = [
        "a b",
        "a_b",
        "a\\_b",
        "a\tb",
        "a\\tb",
        "a\nb",
        "<|im_end|>",
        "<\\|im_end|>",
    ]
    turns = [(1, n, name, "hi") for n, name in enumerate([*names, "me"])]
    assert len(
        {
            role
            for role, _ in parse_dialogues(run_rotate_perspectives(spark, turns))[
                1, "me"
            ]
        }
    ) == len(turns)


def test_query_matches_reference_rendering(spark, small_tables):
    turns = sorted(queries.read_table(spark, small_tables, "conversations").collect())

    def get_role(speaker: str, perspective: str) -> str:
        return {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )

    dialogue_keys = {
        (turn.conv_id, turn.role) for turn in turns if turn.role != "system"
    }
    assert parse_dialogues(
        queries.chat_perspectives(spark, small_tables).collect()
    ) == {
        (conv_id, perspective): [
            (get_role(t.role, perspective), t.text)
            for t in turns
            if t.conv_id == conv_id
        ]
        for conv_id, perspective in dialogue_keys
    }


def test_query_renders_each_non_system_turn_as_assistant_once(spark, small_tables):
    turns = queries.read_table(spark, small_tables, "conversations").collect()
    dialogues = parse_dialogues(
        queries.chat_perspectives(spark, small_tables).collect()
    )
    assistant_turns = [
        (*key, text)
        for key in dialogues
        for role, text in dialogues[key]
        if role == "assistant"
    ]
    non_system_turns = [
        (turn.conv_id, turn.role, turn.text) for turn in turns if turn.role != "system"
    ]
    assert Counter(assistant_turns) == Counter(non_system_turns)
