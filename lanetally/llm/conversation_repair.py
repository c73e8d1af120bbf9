"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Fault classification and turn reconstruction run in the JVM; only role initials and fault codes are sent to Python for
the edit search. Conversations longer than ``segment_turns`` are split into segments. Each segment is searched for every
pair of entry and exit states, and a dynamic programming pass over those costs selects the edit sequence that belongs to
the conversation's optimal repair. The result does not depend on the segment size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    greatest,
    left,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from lanetally.llm.columns import indices, let, null_to_empty, with_struct_fields
from lanetally.llm.edit_lattice import (
    ACCEPTING_STATES,
    CUT_OFF,
    SOUND,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    Lattice,
)
from lanetally.operators.lookup import LookupTable
from lanetally.operators.numbering import with_row_number
from lanetally.runtime import materialize, materialize_coalesced, get_parallelism

SEGMENT_TURNS = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_EDITS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "origin": pa.int32(), "role": pa.string()})
)
_ROUTE_TYPE = pa.struct({"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "edits": _EDITS_TYPE}
)
_REPAIR_DDL = (
    "cost long, audit string, edits array<struct<edit string, origin int, role string>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with minimum-cost edits.

    Returns one row per ``conv_id`` and ``segment``; most conversations fit in one segment and are flagged ``whole``.
    The ``turns`` column holds the repaired turns, each with its ``edit`` and original ``turn`` number. ``audit`` has
    the initial of each edit; ties on ``cost`` are broken by the smallest audit string in ASCII order. These columns
    count faults in the input, with each turn counted only under the first that applies:

    - ``blank``: the text is null or contains only ASCII whitespace. The turn is deleted.
    - ``duplicate``: the role and text match an earlier turn, as with a duplicate row. The turn is deleted.
    - ``truncated``: the last non-whitespace character is not one of ``.!?``

    ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns. Roles
    are compared by initial, and a null or empty role is never valid. Turns are ordered by ``turn``, role and text, with
    nulls first; rows with a null ``conv_id`` form one conversation. Other columns are ignored, empty input produces no
    rows, and texts of any length stay intact and in the JVM.
    """
    if (
        min(
            costs.rerole, costs.delete, costs.insert, costs.truncated + 1, segment_turns
        )
        < 1
    ):
        raise ValueError("edits must cost something, and a segment must hold a turn")
    turn_cols = (
        col("turn").cast("long"),
        col("role").cast("string"),
        col("text").cast("string"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    df = turns.select(struct("conv_id").alias("conversation"), *turn_cols)
    sizes = df.groupBy("conversation").agg(count("*").alias("size"))
    long_conversations = LookupTable(sizes.where(col("size") > segment_turns))
    if long_conversations.is_empty:
        return _repair_segments(_to_single_segments(df), costs, whole=True)
    with_size = long_conversations.join(df, ["conversation"], "left")
    segments = _with_boundary_states(
        _split_into_segments(with_size.where(col("size").isNotNull()), segment_turns),
        costs,
    )
    repaired_short = _repair_segments(
        _to_single_segments(with_size.where(col("size").isNull())), costs, whole=True
    )
    return repaired_short.union(_repair_segments(segments, costs, whole=False))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to one row per turn. ``segment`` and ``place`` give the turn order."""
    exploded = repaired.select(
        "conv_id", "segment", posexplode("turns").alias("place", "repaired")
    )
    return exploded.select("conv_id", "segment", "place", "repaired.*")


def build_repair_reports(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``repair_conversations`` output into per-conversation counts, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns as ``role:text`` lines. It cannot be computed in parallel, so the segments of a
    long conversation are streamed through a single task in order. If ``expected`` is given, exactly its ``conv_id``
    values are reported, with zero counts for conversations that have no turns.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    serialized = repaired.withColumn("lines", array_join(lines, "\n").cast("binary"))
    short_reports = serialized.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    segments = serialized.where(~col("whole")).select(
        "conv_id", "segment", *COUNT_COLUMNS, "audit", "lines"
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    reports = short_reports.union(
        sorted_segments.mapInArrow(
            _merge_segment_reports, short_reports.schema.toNullable()
        )
    )
    if expected is None:
        return reports
    expected_ids = expected.select(col("conv_id").alias("expected")).distinct()
    joined = expected_ids.join(
        reports.hint("merge"), col("expected").eqNullSafe(col("conv_id")), "left"
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", col("expected")).drop("expected").fillna(defaults)
    )


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    return (
        when(~null_to_empty(text).rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(is_duplicate, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )


def _to_single_segments(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment."""

    def with_faults(turns: Column, utterances: Column) -> Column:
        def classify_turn(turn: Column, index: Column) -> Column:
            return turn.withField(
                "fault",
                _classify_fault(
                    turn.text, array_position(utterances, utterances[index]) <= index
                ),
            )

        return transform(turns, classify_turn)

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    conversations = (
        df.repartition("conversation").groupBy("conversation").agg(sorted_turns)
    )
    utterances = transform("turns", lambda turn: struct(turn.role, turn.text))
    return conversations.withColumns(
        {
            "turns": let(utterances, lambda bound: with_faults(col("turns"), bound)),
            "segment": lit(0).cast("long"),
            "before": array().cast("array<struct<turn long, role string>>"),
            "entry": lit(START),
            "exit": lit(None).cast("int"),
        }
    )


def _split_into_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments, each with its preceding turn (``before``) and a ``last`` flag."""
    numbered = with_row_number(
        materialize(df), ["conversation"], ["turn", "role", "text"]
    )
    utterance = struct("role", unhex(sha2("text", 256)).alias("text"))
    numbered = numbered.withColumn("utterance", utterance)
    dedup_keys = ["conversation", "utterance"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("position").alias("first"), count("*").alias("times")
    )
    with_first_position = LookupTable(
        occurrences.where(col("times") > 1).drop("times")
    ).join(numbered, dedup_keys, "left", spread_by="position")

    position = col("position")
    segment = floor((col("position") - 1) / segment_turns).alias("segment")
    turn = struct(
        position,
        "turn",
        "role",
        "text",
        _classify_fault(col("text"), position > col("first")).alias("fault"),
    )
    segments = with_first_position.groupBy("conversation", segment).agg(
        sort_array(collect_list(turn)).alias("turns"),
        bool_or(position == col("size")).alias("last"),
    )
    preceding_turns = numbered.where(position % segment_turns == 0).select(
        "conversation",
        (segment + 1).alias("segment"),
        array(struct("turn", "role")).alias("before"),
    )
    joined = segments.join(
        preceding_turns.hint("merge"), ["conversation", "segment"], "left"
    )
    return materialize(joined.withColumn("before", coalesce("before", array())))


def _with_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` states in the optimal repair of its conversation.

    The task that processes a conversation collects at most 16 costs per segment.
    """

    def find_routes(
        initials: pa.Array, conditions: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        rows = zip(initials.to_pylist(), conditions.to_pylist(), is_last.to_pylist())
        return pa.array(
            [_find_segment_routes(costs, *row) for row in rows], pa.list_(_ROUTE_TYPE)
        )

    routes_udf = arrow_udf(find_routes, "array<struct<entry int, exit int, cost long>>")
    encoded = segments.select("conversation", "segment", *_encode_segment(), "last")
    repartitioned = encoded.repartition(
        get_parallelism(segments.sparkSession), "conversation", "segment"
    )
    routes = routes_udf("initials", "conditions", "last").alias("routes")
    segment_routes, _ = materialize_coalesced(
        repartitioned.select("conversation", "segment", routes)
    )
    schema = f"{segment_routes.drop('routes').schema.toNullable().toDDL()}, entry int, exit int"
    boundary_states = LookupTable(
        segment_routes.groupBy("conversation").applyInArrow(_select_best_routes, schema)
    )
    return segments.join(boundary_states.hinted, ["conversation", "segment"])


def _find_segment_routes(
    costs: EditCosts, initials: str, conditions: str, is_last: bool
) -> list[tuple[int, int | None, int]]:
    """Return the entry state, exit state and minimum cost of each route through a segment, sorted by audit string."""
    lattice = Lattice(initials, conditions, costs, is_last)
    routes = (
        (entry_state, exit_state)
        for entry_state in STATES
        for exit_state in ([None] if is_last else STATES)
    )
    best_by_route = {
        route: best
        for route in routes
        if (
            best := lattice.cheapest(
                route[0], ACCEPTING_STATES if is_last else route[1:]
            )
        )
    }
    return [
        (*route, best_by_route[route][0])
        for route in sorted(best_by_route, key=lambda route: best_by_route[route][1])
    ]


def _select_best_routes(segments: pa.Table) -> pa.Table:
    segments = segments.sort_by("segment")
    routes = segments["routes"]
    suffix_costs = [{None: 0}]
    for index in reversed(range(len(segments))):
        min_costs = dict.fromkeys(STATES, math.inf)
        for entry_state, exit_state, cost in map(dict.values, routes[index].as_py()):
            min_costs[entry_state] = min(
                min_costs[entry_state], cost + suffix_costs[-1][exit_state]
            )
        suffix_costs.append(min_costs)

    states = [START]
    for segment_routes in routes:
        remaining_cost = suffix_costs.pop()[states[-1]]
        optimal_routes = (
            route
            for route in segment_routes.as_py()
            if route["cost"] + suffix_costs[-1][route["exit"]] == remaining_cost
        )
        states.append(
            next(
                route["exit"]
                for route in optimal_routes
                if route["entry"] == states[-1]
            )
        )
    best_path = pa.array(states, pa.int32())
    return (
        segments.drop_columns("routes")
        .append_column("entry", best_path[:-1])
        .append_column("exit", best_path[1:])
    )


def _role_initial(role: Column) -> Column:
    return coalesce(nullif(left(role, lit(1)), lit("")), lit(" "))


def _encode_segment() -> tuple[Column, Column]:
    """Encode a segment's role initials and condition codes as two strings with one character per turn."""

    def encode_condition(turn: Column) -> Column:
        return (
            when(turn.fault.isNull(), SOUND)
            .when(turn.fault == "truncated", CUT_OFF)
            .otherwise(UNUSABLE)
        )

    initials = array_join(transform("turns", lambda turn: _role_initial(turn.role)), "")
    return initials.alias("initials"), array_join(
        transform("turns", encode_condition), ""
    ).alias("conditions")


def _repair_segments(segments: DataFrame, costs: EditCosts, whole: bool) -> DataFrame:
    """Apply each segment's minimum-cost edits from ``entry`` to ``exit`` (any accepting state if ``exit`` is null)."""

    def find_repair(
        initials: str, conditions: str, entry_state: int, exit_state: int | None
    ) -> tuple:
        lattice = Lattice(initials, conditions, costs, last=exit_state is None)
        cost, audit = lattice.cheapest(
            entry_state, ACCEPTING_STATES if exit_state is None else (exit_state,)
        )
        return cost, audit, list(lattice.replay(audit, entry_state))

    def repair_batch(
        initials: pa.Array,
        conditions: pa.Array,
        entry_states: pa.Array,
        exit_states: pa.Array,
    ) -> pa.Array:
        columns = (
            column.to_pylist()
            for column in (initials, conditions, entry_states, exit_states)
        )
        return pa.array(list(map(cache(find_repair), *columns)), _REPAIR_TYPE)

    def apply_edit(step: Column) -> Column:
        original = get("turns", step.origin)
        role = coalesce(step.role, original.role)
        text = null_to_empty(original.text)
        return struct(
            original.turn.alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step.edit.alias("edit"),
        )

    def count_faults(fault_type: str) -> Column:
        return (
            size(F.filter("turns.fault", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    with_edits = with_struct_fields(
        segments,
        arrow_udf(repair_batch, _REPAIR_DDL)(*_encode_segment(), "entry", "exit"),
    )
    return with_edits.select(
        "conversation.conv_id",
        "segment",
        lit(whole).alias("whole"),
        _sum_over_adjacent_turns(
            "turn", lambda prev, curr: greatest(curr - prev - 1, lit(0))
        ).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        _sum_over_adjacent_turns("role", _illegal_transition_flag).alias("illegal"),
        "cost",
        "audit",
        transform("edits", apply_edit).alias("turns"),
    )


def _sum_over_adjacent_turns(
    field: str, metric: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``metric(previous, current)`` over the ``field`` values of adjacent turns."""

    def sum_pairwise(values: Column) -> Column:
        pair_metrics = transform(
            indices(1, size(values)),
            lambda index: metric(values[index - 1], values[index]),
        )
        return aggregate(pair_metrics, lit(0).cast("long"), lambda acc, x: acc + x)

    return let(concat(f"before.{field}", f"turns.{field}"), sum_pairwise)


def _illegal_transition_flag(role: Column, next_role: Column) -> Column:
    return (
        ~concat(_role_initial(role), _role_initial(next_role)).isin(
            *_VALID_ROLE_TRANSITIONS
        )
    ).cast("int")


def _merge_segment_reports(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each conversation's consecutive segments into one report, keeping one batch of text in memory at a time."""
    if (first_batch := next(batches, None)) is None:
        return
    report_fields = (
        field for field in first_batch.schema if field.name not in ("segment", "lines")
    )
    schema = pa.schema([*report_fields, pa.field("repaired_sha256", pa.string())])
    segments = (
        segment
        for batch in chain([first_batch], batches)
        for segment in batch.to_pylist()
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        totals, audits, digest, needs_separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            False,
        )
        for row in conv_segments:
            totals = {name: total + row[name] for name, total in totals.items()}
            audits.append(row["audit"])
            if row["lines"]:
                digest.update(b"\n" * needs_separator + row["lines"])
                needs_separator = True
        report = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], schema)
