"""Round-trip tests for formatting conversations and parsing them back into turns. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, get_executed_plan, collect_tuples
from tickertone.llm.chat import format_conversations, parse_turns
from tickertone.llm.queries import chat_round_trip

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def expected_digests(rows):
    rows = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns = [row[3:] for row in turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        }


def test_merges_consecutive_same_role_turns_and_limits_loss_mask_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "hi 😀"),
        (1, 2, "assistant", "yes"),
        (1, 1, "user", None),
    ]
    formatted = format_conversations(
        make_df(spark, TURN_SCHEMA | {"part": "string", "messages": "int"}, rows)
    )
    [(_, is_split, part, text, spans)] = collect_tuples(formatted)
    assert (is_split, part) == (False, 0)
    assert text == (
        "<|im_start|>user\nhi 😀<|im_sep|><|im_end|>\n<|im_start|>assistant\nyes<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "yes",
        "<\\|im_end|>",
    ]
    assert "Python" not in get_executed_plan(formatted)


def test_round_trips_adversarial_texts_and_roles_with_ties_and_duplicates(spark):
    rng = random.Random(4)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "é😀",
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>\n",
        "<|lf|>",
        "assistant",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
        )

    def random_role():
        return rng.choice(["user", "assistant", "assistant", random_text()])

    rows = [
        (
            rng.randrange(60),
            rng.choice([None, *range(-1, 8)]),
            random_role(),
            random_text(),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (99, 0, "assistant", "long <| " * 50_000)]
    assert_same_rows(
        chat_round_trip(make_df(spark, TURN_SCHEMA, rows)).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_round_trips_sample_conversations(spark, open_tables):
    rows = collect_tuples(open_tables("sf0.001")["conversations"])
    assert_same_rows(
        chat_round_trip(make_df(spark, TURN_SCHEMA, rows)).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (7, 10**12 * turn, ("user", "assistant")[turn % 2], str(turn))
        for turn in range(3000)
    ]
    rows.append((7, None, "assistant", "unnumbered"))
    turns = make_df(spark, TURN_SCHEMA, rows)
    sizes = format_conversations(turns).select(
        "part", F.size(parse_turns(F.col("formatted")))
    )
    assert sorted(collect_tuples(sizes)) == [(0, 1024), (1, 1024), (2, 953)]
    assert_same_rows(
        chat_round_trip(turns).drop("formatted_chars"), expected_digests(rows)
    )


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_full_transcript(spark, turns_per_part):
    roles = [
        *["user"] * 2,
        *["assistant"] * 8,
        "a\nb",
        "a\nb",
        "user",
        None,
        None,
        None,
        "assistant",
        "assistant",
    ]
    turns = make_df(
        spark,
        TURN_SCHEMA,
        [
            (None, turn, role, f"<|{turn}\n" * (turn % 4))
            for turn, role in enumerate(roles)
        ],
    )
    [(*_, full_text, full_spans)] = collect_tuples(format_conversations(turns))
    concatenated, spans = "", []
    for *_, text, part_spans in collect_tuples(
        format_conversations(turns, turns_per_part=turns_per_part).orderBy("part")
    ):
        spans += [
            (len(concatenated) + span["start"], len(concatenated) + span["end"])
            for span in part_spans
        ]
        concatenated += text
    assert concatenated == full_text
    assert spans == [(span["start"], span["end"]) for span in full_spans]


def test_message_spanning_parts_round_trips_as_one_message(spark):
    rows = [(1, turn, "assistant", "x") for turn in range(2050)]
    length = len(
        "<|im_start|>assistant\n" + "<|im_sep|>".join("x" * 2050) + "<|im_end|>\n"
    )
    expected = [row | {"formatted_chars": length} for row in expected_digests(rows)]
    assert_same_rows(chat_round_trip(make_df(spark, TURN_SCHEMA, rows)), expected)


def test_parts_respect_size_limit_for_any_turn_numbering(spark):
    conversations = {
        1: [(turn, "user", str(turn)) for turn in [-(2**63), *range(40), 2**63 - 1]],
        2: [(5, "user", f"{number:02}") for number in range(33)],
        3: [(0, "user", "short")] * 8,
        None: [(None, "assistant", "again")] * 41,
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    formatted = format_conversations(
        make_df(spark, TURN_SCHEMA, rows).repartition(3), turns_per_part=8
    )
    parts = collect_tuples(
        formatted.select(
            "conv_id", "part", "is_split", parse_turns(F.col("formatted"))["text"]
        )
    )
    assert {
        (conv_id, part): (is_split, texts) for conv_id, part, is_split, texts in parts
    } == {
        (conv_id, start // 8): (
            len(turns) > 8,
            [text for *_, text in turns[start : start + 8]],
        )
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 8)
    }
    assert not re.search("Python|Arrow", get_executed_plan(formatted))


def test_handles_null_ids_and_empty_input(spark):
    turns = make_df(spark, TURN_SCHEMA, [(None, None, None, None)] * 2)
    assert collect_tuples(format_conversations(turns)) == [
        (None, False, 0, "<|im_start|>\n<|im_sep|><|im_end|>\n", [])
    ]
    assert chat_round_trip(turns.limit(0)).isEmpty()
