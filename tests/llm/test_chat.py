"""Test chat windows for lossless round trips, token budgets and loss masks. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faturix.llm.byte_bpe import ByteBpe
from faturix.llm.chat import WindowBudget, format_conversations, parse_windows
from faturix.runtime.frames import create_local_df
from faturix.runtime.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    tiktoken_encoding,
    with_conflicting_columns,
)


@pytest.fixture
def windows_of(spark):
    def build_windows(turns, budget=WindowBudget()):
        turns_df = create_local_df(
            spark, turns, "conv_id long, turn long, role string, text string"
        )
        windows_df = format_conversations(
            with_conflicting_columns(turns_df, "segment", "window", "borrowed"),
            ByteBpe(spark),
            budget,
        )
        rows = (
            parse_windows(windows_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        return sorted(rows, key=lambda row: (row.segment, row.window))

    return build_windows


def assert_round_trip(windows, turns):
    expected_turns = defaultdict(list)
    actual_turns = defaultdict(list)
    actual_targets = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1], t[2] or "", t[3] or "")
    ):
        expected_turns[conv_id].append((role or "", text or ""))
    for window in windows:
        actual_turns[window.conv_id] += map(tuple, window.turns)
        actual_targets[window.conv_id] += window.targets
    assert actual_turns == expected_turns
    assert actual_targets == {
        key: [text for role, text in conv_turns if role == "assistant"]
        for key, conv_turns in expected_turns.items()
    }


def test_renders_chat_template_and_loss_mask(windows_of):
    (window,) = windows_of(
        [(1, 1, "assistant", "\\### user: </turn>"), (1, 0, "user", "🍋?")]
    )
    escaped = r"\\#\#\# user: <\/turn>"
    assert window.text == f"### user: 🍋?</turn>\n### assistant: {escaped}</turn>\n"
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [escaped]


def test_round_trip_with_delimiters_nulls_ties_and_duplicates(windows_of):
    rng = random.Random(6)
    fragments = [
        "\\",
        "#",
        "### ",
        "assistant: ",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        "$1",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "a: b</turn>\n+%",
        "Assistant",
    ]
    turn_numbers = [None, -(2**63), 2**63 - 2, *range(-9, 20)]
    turns = [
        (rng.choice([None, 1, 2, 3]), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    turns += turns[:20]
    assert_round_trip(
        windows_of(turns, WindowBudget(tokens=80, history_tokens=40, segment_turns=4)),
        turns,
    )


def test_long_conversation_spans_partitions_and_preserves_budget_system_prompt_and_history(
    spark, windows_of
):
    rng = random.Random(7)
    turns = [
        (
            1,
            n,
            ("assistant", "user")[n % 2],
            f"{n} {generate_prose(rng, rng.randrange(8))}",
        )
        for n in range(1, 900)
    ]
    turns.append((1, 0, "system", "Be brief."))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        windows = windows_of(
            turns,
            WindowBudget(
                tokens=200, history_turns=2, history_tokens=100, segment_turns=32
            ),
        )
    assert_round_trip(windows, turns)
    assert len({window.task for window in windows}) > 4

    for previous_window, window in zip(windows, windows[1:]):
        assert (
            window.n_tokens
            == len(tiktoken_encoding().encode_ordinary(window.text))
            <= 200
        )
        repeated_turns = window.text.split("</turn>\n")[: window.n_repeated]
        assert repeated_turns == [
            "### system: Be brief.",
            *previous_window.text.split("</turn>\n")[-3:-1],
        ]


def test_oversized_turn_gets_own_window_without_truncation(windows_of):
    turns = [
        (1, 0, "user", "Go."),
        (1, 1, "assistant", generate_prose(random.Random(8), 200_000)),
        (1, 2, "user", "Stop."),
    ]
    windows = windows_of(turns)
    assert_round_trip(windows, turns)
    assert [(window.n_tokens > 2048, window.n_repeated) for window in windows] == [
        (False, 0),
        (True, 0),
        (False, 0),
    ]


def test_empty_input_returns_no_windows(windows_of):
    assert windows_of([]) == []
