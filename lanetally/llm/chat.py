"""Format conversations as training windows that fit a token budget. All operations run in the JVM (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_min,
    array_remove,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from lanetally.llm.columns import indices, let, null_to_empty, with_struct_fields
from lanetally.operators.lookup import LookupTable
from lanetally.operators.numbering import with_row_number

TOKEN_BUDGET = 2_048
HISTORY_TURNS = 2
# Longer conversations are split into window-aligned segments of at most this many turns plus one window.
SEGMENT_TURNS = 256

# Approximates a subword tokenizer: a token is up to four letters, up to three digits, or any other non-space character.
TOKEN_PATTERN = r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"
_MARKERS_PER_TURN = 3
_SPANS_DDL = "array<struct<start int, length int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that serializes a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings are escaped with a backslash after their first
    character, and backslashes are doubled. This prevents text from injecting a turn and keeps the encoding reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|message|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<unk>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_characters = "".join(
            rf"\x{{{ord(control[0]):x}}}" for control in self.controls
        )
        lookarounds = "|".join(
            rf"(?<=\Q{control[0]}\E)(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(
            text, rf"[\\{first_characters}](?:(?<=\\)|{lookarounds})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(
                substr(raw_turn, lit(len(self.turn_start) + 1)),
                rf"\Q{self.role_end}\E",
                2,
            )
            return let(
                parts,
                lambda p: struct(
                    self.unescape(p[0]).alias("role"), self.unescape(p[1]).alias("text")
                ),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def targets(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped texts covered by the loss mask as an array."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substring(formatted, span.start + 1, span.length)
            ),
        )


def build_chat_windows(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    tokens: Column | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows of complete turns.

    Each window holds as many new turns as fit the ``budget``. It starts with the conversation's leading system turn,
    if any, and repeats up to ``history_turns`` earlier turns, provided they fit in half the budget and leave room for
    a new turn. An oversized turn is not truncated; its window is flagged ``over_budget``. ``tokens`` is the token count
    of each row, which is estimated when null or omitted. ``segment_turns`` only controls how the work is distributed
    and does not affect the output.

    Returns ``conv_id``, ``first_turn`` (0-based index of the first new turn), the counts of leading ``repeated_turns``
    and of ``new_turns``, ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans``. The spans give the 0-based
    ``start`` and the ``length``, in code points, of the new assistant texts, so each is a training target exactly once.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty, rows
    with a null ``conv_id`` form one conversation, duplicate rows are separate turns, and other columns are ignored.
    """
    if not 0 <= history_turns < segment_turns:
        raise ValueError(
            "history_turns must be less than segment_turns, and not negative"
        )
    estimate = regexp_count(concat_ws(" ", "role", "text"), lit(TOKEN_PATTERN))
    n_tokens = _MARKERS_PER_TURN + (
        estimate if tokens is None else coalesce(tokens, estimate)
    ).cast("long")
    turns = conversations.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        n_tokens.alias("tokens"),
    )
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"), "turn", "role", "text", "tokens"
    )
    segments = (
        _assign_segments(turns, budget, segment_turns, history_turns)
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            count_if("borrowed").cast("int").alias("borrowed"),
            bool_or("opening").alias("has_opening"),
        )
    )
    # ``system`` is the number of system turns (0 or 1) kept in every window; ``before`` holds the token prefix sums.
    n_system = (col("has_opening") & (col("turns")[0].role == "system")).cast("int")
    prefix_sums = aggregate(
        "turns",
        F.array(lit(0).cast("long")),
        lambda acc, t: array_append(acc, _last(acc) + t.tokens),
    )
    with_prefix_sums = with_struct_fields(
        segments, struct(n_system.alias("system"), prefix_sums.alias("before"))
    )
    windows = transform(
        _compute_window_spans(budget, history_turns),
        lambda span: _format_window(span, template, budget),
    )
    return with_prefix_sums.select("conv_id", inline(windows))


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted ``windows`` and compute digests that can be validated against those of the raw rows.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256`` over all text covered by the loss mask; and ``formatted_chars``. Partial SHA-256
    digests cannot be merged, so unlike formatting, this check requires each conversation to fit in a single row.
    """
    new_turns = F.slice(
        template.turns(col("text")), col("repeated_turns") + 1, length("text")
    )
    lines = transform(
        new_turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    targets = array_join(template.targets(col("text"), col("loss_spans")), "")
    part = struct("first_turn", lines.alias("lines"), targets.alias("targets"))
    aggregated = windows.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = flatten("parts.lines")
    targets = array_join("parts.targets", "")
    return aggregated.select(
        "conv_id",
        size(lines).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(targets).cast("long").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_segments(
    turns: DataFrame, budget: int, segment_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``segment``, and replicate turns into later segments that repeat them, flagged ``borrowed``.

    A segment's ID is the index of its first non-replicated turn, which also starts a window. Only conversations longer
    than ``segment_turns`` need row numbers, which are assigned with a distributed sort.
    """
    lengths = turns.groupBy("conv_id").agg(count("*").alias("length"))
    long_conversations = LookupTable(lengths.where(col("length") > segment_turns))
    single_segment_cols = {
        "segment": lit(0).cast("long"),
        "borrowed": lit(False),
        "opening": lit(True),
    }
    if long_conversations.is_empty:
        return turns.withColumns(single_segment_cols)
    with_length = long_conversations.join(turns, ["conv_id"], "left", spread_by="turn")

    # Row numbering drops null group keys, so use a non-null string key for the conversation.
    keyed = with_length.where(col("length").isNotNull()).withColumn(
        "name", null_to_empty(col("conv_id").cast("string"))
    )
    numbered = with_row_number(
        keyed, ["name"], [col("turn").asc_nulls_last(), "role", "text", "tokens"]
    )
    index = col("position") - 1
    is_system_prompt = (col("position") == 1) & (col("role") == "system")
    with_block = numbered.withColumns(
        {"block": floor(index / segment_turns).cast("int"), "opening": is_system_prompt}
    )
    boundaries = LookupTable(
        _compute_segment_boundaries(with_block, budget, segment_turns, history_turns)
    )

    primary_segment = when(index >= col("border"), col("border")).otherwise(
        col("previous")
    )
    overlap_segments = F.filter(
        F.array("border", "next"),
        lambda start: ~is_system_prompt & (start - index).between(1, history_turns),
    )
    segments = explode(array_union(F.array(primary_segment), overlap_segments))
    exploded = with_block.join(boundaries.hinted, ["name", "block"]).withColumn(
        "segment", segments
    )
    later_segments = boundaries.hinted.where(col("border") > col("previous")).select(
        "name", col("border").alias("segment")
    )
    replicated = exploded.drop("previous", "border", "next").unionByName(
        with_block.where("opening").join(later_segments, "name")
    )
    segmented = replicated.withColumn("borrowed", col("segment") > index).drop(
        "name", "position", "block"
    )
    return (
        with_length.where(col("length").isNull())
        .withColumns(single_segment_cols)
        .unionByName(segmented)
    )


def _compute_segment_boundaries(
    turns: DataFrame, budget: int, block_turns: int, history_turns: int
) -> DataFrame:
    """Return the boundary (``border``) of each ``block``, along with those of the ``previous`` and ``next`` blocks.

    A boundary is the start of the window containing the block's last turn. Each boundary depends on the previous one,
    so a conversation's token counts (but not its texts) are collected into a single row.
    """
    sorted_counts = sort_array(collect_list(struct("position", "tokens"))).tokens
    blocks = turns.groupBy("name", "block").agg(
        sorted_counts.alias("costs"), bool_or("opening").alias("opening")
    )
    conversations = blocks.groupBy("name").agg(
        flatten(sort_array(collect_list(struct("block", "costs"))).costs).alias(
            "costs"
        ),
        bool_or("opening").cast("int").alias("system"),
        count("*").cast("int").alias("blocks"),
    )
    token_counts = col("costs")
    n_system = col("system")
    block_indices = indices(0, col("blocks"))

    def sum_tokens(start: Column, end: Column) -> Column:
        return aggregate(
            indices(start, end),
            lit(0).cast("long"),
            lambda acc, index: acc + token_counts[index],
        )

    def make_window(start: Column, tokens: Column) -> Column:
        return struct(start.alias("new"), tokens.alias("tokens"))

    def add_turn(window: Column, index: Column) -> Column:
        extended_tokens = window.tokens + token_counts[index]
        new_window_tokens = n_system * token_counts[0] + sum_tokens(
            _history_start(index, sum_tokens, budget, history_turns), index + 1
        )
        return when(
            (index <= n_system) | (extended_tokens <= budget),
            make_window(window.new, extended_tokens),
        ).otherwise(make_window(index, new_window_tokens))

    def add_block(last_windows: Column, block: Column) -> Column:
        turn_indices = indices(
            block * block_turns, least((block + 1) * block_turns, size(token_counts))
        )
        return array_append(
            last_windows, aggregate(turn_indices, _last(last_windows), add_turn)
        )

    def make_boundary_row(starts: Column, block: Column) -> Column:
        next_start = starts[least(block + 2, col("blocks"))].alias("next")
        return struct(
            block.alias("block"),
            starts[block].alias("previous"),
            starts[block + 1].alias("border"),
            next_start,
        )

    last_windows = aggregate(
        block_indices, F.array(make_window(lit(0), lit(0).cast("long"))), add_block
    )
    rows = let(
        last_windows.new,
        lambda starts: transform(
            block_indices, lambda block: make_boundary_row(starts, block)
        ),
    )
    return conversations.select("name", inline(rows))


def _history_start(
    index: Column,
    sum_tokens: Callable[[Column, Column], Column],
    budget: int,
    history_turns: int,
) -> Column:
    """Return the first history index for a window starting at ``index``. ``sum_tokens`` totals a range of turns."""
    n_system = col("system")

    def fits_budget(start: Column) -> Column:
        total_tokens = sum_tokens(lit(0), n_system) + sum_tokens(start, index + 1)
        return (2 * sum_tokens(start, index) <= budget) & (total_tokens <= budget)

    earliest = array_min(
        F.filter(indices(greatest(n_system, index - history_turns), index), fits_budget)
    )
    return coalesce(earliest, greatest(n_system, index))


def _compute_window_spans(budget: int, history_turns: int) -> Column:
    """Return a segment's windows as turn indices: the ``history`` start, ``new`` turn start and exclusive ``end``."""
    prefix_sums = col("before")
    n_system = col("system")

    def start_span(index: Column) -> Column:
        history = _history_start(
            index,
            lambda start, end: prefix_sums[end] - prefix_sums[start],
            budget,
            history_turns,
        )
        return struct(
            history.alias("history"), index.alias("new"), (index + 1).alias("end")
        )

    def add_turn(spans: Column, index: Column) -> Column:
        extended = array_append(
            F.slice(spans, 1, size(spans) - 1), _last(spans).withField("end", index + 1)
        )
        fits_budget = (index == n_system) | (
            _count_tokens(_last(spans).history, index + 1) <= budget
        )
        return when(fits_budget, extended).otherwise(
            array_append(spans, start_span(index))
        )

    return aggregate(
        indices(col("borrowed") + 1, size("turns")),
        F.array(start_span(col("borrowed"))),
        add_turn,
    )


def _count_tokens(start: Column, end: Column) -> Column:
    """Count the tokens in the system turn plus the turns from ``start`` up to but excluding ``end``."""
    prefix_sums = col("before")
    return prefix_sums[col("system")] + prefix_sums[end] - prefix_sums[start]


def _format_window(span: Column, template: ChatTemplate, budget: int) -> Column:
    def render_turn(index: Column) -> Column:
        turn = col("turns")[index]
        header = concat(
            lit(template.turn_start), template.escape(turn.role), lit(template.role_end)
        )
        is_target = (index >= span.new) & (turn.role == "assistant")
        return struct(
            header.alias("head"),
            template.escape(turn.text).alias("body"),
            is_target.alias("is_target"),
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        body_span = struct(
            (acc.chars + length(turn.head)).alias("start"),
            length(turn.body).alias("length"),
        )
        spans = when(turn.is_target, array_append(acc.spans, body_span)).otherwise(
            acc.spans
        )
        return struct(
            (body_span.start + body_span.length + len(template.turn_end)).alias(
                "chars"
            ),
            spans.alias("spans"),
        )

    def build_row(rendered_turns: Column) -> Column:
        initial_acc = struct(
            lit(0).alias("chars"), F.array().cast(_SPANS_DDL).alias("spans")
        )
        formatted = transform(
            rendered_turns,
            lambda turn: concat(turn.head, turn.body, lit(template.turn_end)),
        )
        return struct(
            (col("segment") + span.new - col("borrowed")).alias("first_turn"),
            (size(rendered_turns) - (span.end - span.new)).alias("repeated_turns"),
            (span.end - span.new).alias("new_turns"),
            _count_tokens(span.history, span.end).alias("n_tokens"),
            (_count_tokens(span.history, span.end) > budget).alias("over_budget"),
            array_join(formatted, "").alias("text"),
            aggregate(rendered_turns, initial_acc, accumulate_loss_spans).spans.alias(
                "loss_spans"
            ),
        )

    return let(
        transform(
            concat(indices(0, col("system")), indices(span.history, span.end)),
            render_turn,
        ),
        build_row,
    )


def _last(array: Column) -> Column:
    return element_at(array, -1)
