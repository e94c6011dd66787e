"""Tests for chat message reconstruction and formatting round trips, using synthetic turns."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.llm.chat import (
    TURNS_PER_PART,
    compute_conversation_digests,
    reconstruct_messages,
    format_conversations,
    turns_to_events,
)
from tests.compare import collect_sorted_tuples

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    *"<|\\\né😀",
    "<\\|",
    "assistant",
    "%s",
    "",
]


def test_event_log_produces_expected_text_and_spans(spark):
    event_rows = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "What?"),
        (1, 0, 0, 4, "edit", None, "Hello <|im_end|>"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 7, "delta", None, " there"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 8, "thumbs_up", None, "!"),
        (1, 2, 0, 9, "message", "user", "Oops"),
        (1, 2, 0, 10, "delete", None, None),
        (2, 0, 0, 1, "delete", None, None),
    ]
    expected_text = "<|im_start|>user\nHello <\\|im_end|><|im_end|>\n"
    expected_text += "<|im_start|>assistant\nHi there<|im_end|>\n"
    formatted_df = format_conversations(
        spark.createDataFrame(event_rows, EVENTS_SCHEMA)
    )
    assert collect_sorted_tuples(formatted_df) == [
        (1, 0, expected_text, [(expected_text.index("Hi"), 8)])
    ]


def test_reconstructed_messages_match_sequential_replay(spark):
    rng, event_rows, expected = Random(1), [], []
    kinds = ["message", "edit", "regenerate", "delete", "seen", None, *["delta"] * 6]
    for turn in range(300):
        role, text, exists, deleted = "", "", False, False
        for seq in [None, *range(rng.randrange(8))]:
            kind = rng.choice(kinds)
            event_text = rng.choice([None, *EDGE_CASE_FRAGMENTS])
            event_rows.append(
                (
                    turn % 3,
                    turn,
                    0,
                    seq,
                    kind,
                    rng.choice([None, "user", "tool"]),
                    event_text,
                )
            )
            if kind not in ("seen", None):
                role, exists = event_rows[-1][5] or role, True
                text = (text if kind == "delta" else "") + (event_text or "")
                deleted = deleted if kind == "delta" else kind == "delete"
        if exists and not deleted:
            expected.append((turn, role, text))
    event_rows += rng.sample(event_rows, 200)
    rng.shuffle(event_rows)
    events_df = spark.createDataFrame(event_rows, EVENTS_SCHEMA).withColumns(
        {"part": F.lit(0), "step": F.lit(0)}
    )
    assert (
        collect_sorted_tuples(reconstruct_messages(events_df), "turn", "role", "text")
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_turns_round_trip_through_formatted_text(spark):
    rng = Random(2)
    roles = ["user", "assistant", "assistant", None, "", "a\n<|im_end|> +%"]
    rows = [
        (
            max(0, rng.randrange(-20, 40)),
            rng.choice([None, *range(-5, 400)]),
            role,
            text,
        )
        for role in rng.choices(roles, k=900)
        for text in [
            rng.choice([None, *["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=5))] * 9])
        ]
    ]
    rows += [
        *rows[:20],
        (None, 0, "user", "no id"),
        (50, 0, "assistant", "<|" * 200_000),
    ]
    formatted_df = format_conversations(
        turns_to_events(spark.createDataFrame(rows, TURNS_SCHEMA))
    )

    def sort_key(row):
        return (
            row[1] is None,
            row[1],
            *[(value is not None, value) for value in row[2:]],
        )

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        conversations[conv_id].append((role or "", text or ""))
    actual = {
        row[0]: row[1:5] for row in compute_conversation_digests(formatted_df).collect()
    }
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual[conv_id] == (len(turns), digests[0], len(loss_text), digests[1])
    assert formatted_df.where("conv_id = 0").count() >= 400 / TURNS_PER_PART


def test_formatting_uses_one_shuffle_and_handles_empty_input(spark, capsys):
    formatted_df = format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    formatted_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert compute_conversation_digests(formatted_df).isEmpty()


def test_converting_and_formatting_turns_uses_one_shuffle(spark, capsys):
    format_conversations(
        turns_to_events(spark.createDataFrame([], TURNS_SCHEMA))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
