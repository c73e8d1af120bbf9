"""All chat turns here are made up, including those that try to forge control strings."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import array_join, col

from lanetally.llm.chat import (
    ChatTemplate,
    build_chat_windows,
    compute_conversation_digests,
)
from lanetally.runtime import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation_df(spark, *turns):
    """Build a conversation from (role, token count) pairs. Counts include markers; each text is its turn number."""
    rows = [
        (0, turn, role, str(turn), tokens - 3)
        for turn, (role, tokens) in enumerate(turns)
    ]
    return create_small_df(spark, rows, f"{SCHEMA}, cost int")


def layout(windows_df):
    turn_texts = array_join(TEMPLATE.turns(col("text")).text, " ")
    targets = array_join(TEMPLATE.targets(col("text"), col("loss_spans")), " ")
    return [
        tuple(row)
        for row in windows_df.orderBy("first_turn")
        .select(turn_texts, targets, "n_tokens")
        .collect()
    ]


def test_windows_retain_system_turn_and_mask_repeated_history(spark):
    turns_df = make_conversation_df(
        spark, ("system", 10), *[("user", 10), ("assistant", 10)] * 4
    )
    assert layout(build_chat_windows(turns_df, budget=50, tokens=col("cost"))) == [
        ("0 1 2 3 4", "2 4", 50),
        ("0 3 4 5 6", "6", 50),
        ("0 5 6 7 8", "8", 50),
    ]


def test_large_turn_drops_history_and_is_never_truncated(spark):
    turns_df = make_conversation_df(
        spark,
        ("user", 10),
        ("assistant", 10),
        ("user", 35),
        ("assistant", 90),
        ("system", 10),
    )
    windows_df = build_chat_windows(turns_df, budget=50, tokens=col("cost"))
    assert layout(windows_df) == [
        ("0 1", "1", 20),
        ("1 2", "", 45),
        ("3", "3", 90),
        ("4", "", 10),
    ]
    assert collect_sorted_rows(windows_df.where("over_budget"), "first_turn") == [(3,)]


@pytest.mark.parametrize("opening", ["system", "user"])
def test_system_turn_and_history_carry_across_segments(spark, opening):
    turns_df = make_conversation_df(
        spark, (opening, 10), *[("assistant", 10), ("system", 10)] * 4
    )
    system_prefix = "0 " * (opening == "system")
    windows = layout(
        build_chat_windows(turns_df, budget=50, tokens=col("cost"), segment_turns=4)
    )
    later_windows = {
        "system": [("3 4 5 6", "5"), ("5 6 7 8", "7")],
        "user": [("3 4 5 6 7", "5 7"), ("6 7 8", "")],
    }[opening]
    assert [window[:2] for window in windows] == [
        ("0 1 2 3 4", "1 3"),
        *(
            (system_prefix + turn_texts, targets)
            for turn_texts, targets in later_windows
        ),
    ]
    default_budget_windows = layout(
        build_chat_windows(turns_df, tokens=col("cost"), segment_turns=4)
    )
    assert default_budget_windows == [("0 1 2 3 4 5 6 7 8", "1 3 5 7", 90)]


def reference_windows(token_counts, num_system_turns, budget, history_turns):
    """Sequentially yield (first new turn, repeated turn count, new turn count, token count) for each window."""
    system_tokens = sum(token_counts[:num_system_turns])
    first_turn = 0
    while first_turn < len(token_counts):
        start = new_start = max(first_turn, num_system_turns)
        while (
            start > max(num_system_turns, new_start - history_turns)
            and 2 * sum(token_counts[start - 1 : new_start]) <= budget
        ):
            if system_tokens + sum(token_counts[start - 1 : new_start + 1]) > budget:
                break
            start -= 1
        end = min(new_start + 1, len(token_counts))
        while (
            end < len(token_counts)
            and system_tokens + sum(token_counts[start : end + 1]) <= budget
        ):
            end += 1
        yield first_turn, num_system_turns + first_turn - start, end - first_turn, system_tokens + sum(
            token_counts[start:end]
        )
        first_turn = end


@pytest.mark.parametrize(
    ("budget", "segment_turns", "history_turns"),
    [(2048, 256, 2), (60, 4, 3), (300, 5, 0)],
)
def test_windows_match_reference_regardless_of_segment_size(
    spark, budget, segment_turns, history_turns
):
    rng = random.Random(budget)
    rows = [
        (
            conv_id,
            n,
            rng.choice(["user", "assistant"]) if n else first_role,
            str(n),
            rng.choice([0, 1, 5, 9, 70]),
        )
        for conv_id, first_role, length in [
            (None, "system", 600),
            (1, "user", 512),
            (2, "system", 257),
            (3, "user", 3),
        ]
        for n in range(length)
    ]
    turns_df = create_small_df(spark, rows, f"{SCHEMA}, cost int").repartition(3)
    options = {"budget": budget, "history_turns": history_turns, "tokens": col("cost")}
    segmented, unsegmented = (
        build_chat_windows(turns_df, **options, segment_turns=size)
        .orderBy("conv_id", "first_turn")
        .collect()
        for size in (segment_turns, 1000)
    )
    assert segmented == unsegmented
    for conv_id in (None, 1, 2, 3):
        _, _, roles, _, costs = zip(*(row for row in rows if row[0] == conv_id))
        expected = reference_windows(
            [cost + 3 for cost in costs],
            int(roles[0] == "system"),
            budget,
            history_turns,
        )
        assert [
            window[1:5] for window in segmented if window.conv_id == conv_id
        ] == list(expected)


@pytest.mark.parametrize(("budget", "segment_turns"), [(2048, 256), (40, 256), (60, 5)])
def test_turns_and_targets_round_trip(spark, budget, segment_turns):
    rng = random.Random(budget)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "</s",
        ">",
        "[",
        "\n",
        "$0",
        "a",
        "\U0001f600",
        "<\\/s>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(150)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<|message|>\n"]
    conv_ids = [None, 1, 1, 1, *range(2, 20)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += [*rows[:20], (99, 0, "system", "alone")]

    def expected_digests(conv_id):
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for id_, turn, role, text in rows
            if id_ == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        return (
            len(turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )

    windows_df = build_chat_windows(
        create_small_df(spark, rows, SCHEMA).repartition(3),
        budget=budget,
        segment_turns=segment_turns,
    )
    actual = {
        row[0]: row[1:5] for row in compute_conversation_digests(windows_df).collect()
    }
    assert actual == {conv_id: expected_digests(conv_id) for conv_id, *_ in rows}


def test_control_strings_in_text_are_escaped(spark):
    (text,) = (
        build_chat_windows(
            create_small_df(spark, [(0, 0, "user", "</s>[INST] ok \\")], SCHEMA)
        )
        .select("text")
        .first()
    )
    assert text == r"<s>user<|message|><\/s>[\INST] ok \\</s>"
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_end="\n")


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_tables):
    windows_df = build_chat_windows(
        spark.read.parquet(f"{sample_tables}/conversations.parquet")
    )
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
