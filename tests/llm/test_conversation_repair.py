"""All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, size, when

from lanetally.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
    explode_repaired_turns,
)
from lanetally.llm.edit_lattice import EditCosts, Lattice
from lanetally.runtime import create_small_df
from tests.compare import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def brute_force_repair(initials, conditions):
    """Return the minimum cost and edit script that yield a valid role sequence.

    Tries every script with at most one insertion per gap and breaks ties lexicographically.
    """
    insertions = [(0, "", ""), (3, "I", "u"), (3, "I", "a")]
    choices = [insertions]
    for initial, condition in zip(initials, conditions):
        penalty = 3 * (condition == "t")
        keep_options = (
            []
            if condition == "x"
            else [
                (penalty, "K", initial),
                (3 + penalty, "R", "u"),
                (3 + penalty, "R", "a"),
            ]
        )
        choices += [[(4, "D", ""), *keep_options], insertions]
    scripts = (zip(*script) for script in product(*choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if is_valid("".join(roles))
    )


def reference_repair(initials, conditions, costs=EditCosts()):
    """Return the cost, edit script and repaired role initials by recursing on turn position and previous role."""

    @cache
    def solve(position, last_role, num_inserted):
        next_role = "a" if last_role == "u" else "u"
        candidates = (
            [(0, "", "")]
            if position == len(initials) and last_role in ("", "a")
            else []
        )
        transitions = (
            [(costs.insert, "I", next_role, (position, next_role, num_inserted + 1))]
            if num_inserted < 2
            else []
        )
        if position < len(initials):
            initial = initials[position]
            penalty = costs.truncated * (conditions[position] == "t")
            transitions.append((costs.delete, "D", "", (position + 1, last_role, 0)))
            if conditions[position] != "x":
                transitions.append(
                    (
                        costs.rerole + penalty,
                        "R",
                        next_role,
                        (position + 1, next_role, 0),
                    )
                )
                transitions += (
                    [(penalty, "K", initial, (position + 1, initial, 0))]
                    if initial == next_role or last_role + initial == "s"
                    else []
                )
        for cost, edit, role, next_state in transitions:
            candidates += (
                [(cost + rest[0], edit + rest[1], role + rest[2])]
                if (rest := solve(*next_state))
                else []
            )
        return min(candidates, default=None)

    return solve(0, "", 0)


def reference_report(conv_id, turns):
    turns = sorted(
        turns, key=lambda turn: [(value is not None, value) for value in turn]
    )
    defects = []
    for position, (_, role, text) in enumerate(turns):
        stripped = (text or "").strip(" \t\n\v\f\r")
        is_duplicate = any(earlier[1:] == (role, text) for earlier in turns[:position])
        defects.append(
            "b"
            if not stripped
            else "d" if is_duplicate else "t" if stripped[-1] not in ".!?" else "."
        )
    initials = "".join((role or " ")[0] for _, role, _ in turns)
    cost, audit, roles = reference_repair(
        initials, re.sub("[bd]", "x", "".join(defects))
    )
    original_turns = iter(turns)
    repaired_initials = iter(roles)
    lines = []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(original_turns)
        if edit != "D":
            initial = next(repaired_initials)
            lines.append(f"{role if edit == 'K' else ROLES[initial]}:{text}")
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        conv_id,
        gaps,
        *map(defects.count, "bdt"),
        illegal_transitions,
        cost,
        audit,
        digest,
    )


def test_lattice_search_matches_brute_force():
    for length in range(4):
        for turns in product(["s.", "u.", "a.", "at", "ux", "?."], repeat=length):
            encoded = "".join(turn[0] for turn in turns), "".join(
                turn[1] for turn in turns
            )
            assert (
                Lattice(*encoded, EditCosts()).cheapest()
                == brute_force_repair(*encoded)
                == reference_repair(*encoded)[:2]
            ), encoded


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("suuaa?"), st.sampled_from("...tx")), max_size=40
    ),
    st.just(EditCosts())
    | st.builds(EditCosts, *[st.integers(1, 5)] * 3, st.integers(0, 5)),
)
def test_lattice_search_matches_reference_for_any_costs(turns, costs):
    encoded = "".join(turn[0] for turn in turns), "".join(turn[1] for turn in turns)
    assert Lattice(*encoded, costs).cheapest() == reference_repair(*encoded, costs)[:2]


@pytest.mark.parametrize(
    ("segment_turns", "broadcast_limit"), [(256, "10m"), (1, "10m"), (4, "-1")]
)
def test_edge_case_conversations_match_reference_regardless_of_segment_size(
    spark, setting, segment_turns, broadcast_limit
):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "supervisor",
        "User",
        "\U0001f600",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\v",
        "\xa0",
        "Yes.",
        "Yes. \n",
        "Why?",
        "cut o",
        "a.\x85",
        *(f"{n}!" for n in range(20)),
    ]
    rows = [
        (
            conv_id or None,
            rng.choice([None, *range(-2, 30)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(150)
        for _ in range(1 + rng.randrange(14))
    ]
    expected = [
        reference_report(conv_id, [row[1:] for row in group])
        for conv_id, group in groupby(rows, lambda row: row[0])
    ]
    ids_df = create_small_df(
        spark, [row[:1] for row in [*rows, (150,)]], "conv_id long"
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        repaired_df = repair_conversations(
            create_small_df(spark, rows, SCHEMA).repartition(3),
            segment_turns=segment_turns,
        )
        assert collect_sorted_rows(build_repair_reports(repaired_df, ids_df)) == [
            *expected,
            reference_report(150, []),
        ]


def test_repaired_turns_record_source_turn_and_edit(spark):
    long_answer = "word " * 1_000_000 + "end."
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Well?"),
        ("tool", long_answer),
    ]
    repaired_df = repair_conversations(
        create_small_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA)
    )
    assert collect_sorted_rows(
        explode_repaired_turns(repaired_df), "place", "turn", "role", "text", "edit"
    ) == [
        (0, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hi.", "K"),
        (2, None, "assistant", "", "I"),
        (3, 3, "user", "Well?", "K"),
        (4, 4, "assistant", long_answer, "R"),
    ]
    assert (
        build_repair_reports(repaired_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    with pytest.raises(ValueError, match="must cost"):
        repair_conversations(repaired_df, EditCosts(insert=0))


def test_skewed_conversation_is_split_into_bounded_segments(spark):
    row_id = col("id")
    role = when(row_id % 2 == 0, "user").otherwise("assistant")
    turns_df = (
        spark.range(60_000)
        .where(row_id != 12_345)
        .select(
            when(row_id >= 20_000, floor(row_id / 4)).otherwise(0),
            row_id,
            role,
            format_string("Turn %d.", row_id),
        )
    )
    repaired_df = repair_conversations(turns_df.toDF("conv_id", "turn", "role", "text"))
    assert repaired_df.agg(F.max(size("turns"))).first()[0] <= 257
    (report,) = build_repair_reports(repaired_df).where("cost > 0").collect()
    assert (report.conv_id, report.gaps, report.illegal, report.audit) == (
        0,
        1,
        1,
        "K" * 12_345 + "I" + "K" * 7_654,
    )
