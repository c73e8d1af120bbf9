"""Heuristic quality rules, with failures recorded in a per-document bitmask.

Scanning the texts is the only expensive step, so ``evaluate_rules`` evaluates every rule once and keeps the metrics.
Policies and ablations are then bitwise operations on the results, which can be stored without the texts.
Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lanetally.llm.columns import indices, let, null_to_empty, with_struct_fields

WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position is its bit index in stored results, so append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "duplicate_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.word_chars,
    "stuttering": lambda m: 100 * m.n_stutters > 30 * m.n_words,
    "abusive": lambda m: (m.n_blocked_words >= 2)
    & (200 * m.n_blocked_words > m.n_words),
    "under_fifty_words": lambda m: m.n_words < 50,
    "some_duplicate_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
}


@dataclass(frozen=True)
class Policy:
    """The rules enforced for one version of the corpus. Released versions must not be changed."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_windows"))
STANDARD_POLICY = Policy(
    "v3",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "duplicate_lines",
        "odd_word_length",
        "shouting",
        "stuttering",
    ),
)
# The "abusive" rule rejects nothing unless ``blocked_words`` was passed to ``evaluate_rules``.
STRICT_POLICY = Policy(
    "v3-strict",
    (*STANDARD_POLICY.rules, "abusive", "under_fifty_words", "some_duplicate_lines"),
)


def evaluate_rules(
    documents: DataFrame, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics on each row's full ``text`` and set one bit of ``failure_bits`` per failed rule, without a shuffle.

    Words are delimited by ASCII whitespace; a null text has none. These columns are added or replaced:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them
    - ``n_symbols`` (``#*$%&|<>``) and ``n_capitals`` (A to Z)
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words inside any five-word window that occurs more than once in the text
    - ``n_stutters``: words equal to the previous word
    - ``n_blocked_words``: case-insensitive, whole-word matches of ``blocked_words``

    Rows are evaluated independently, so duplicates get identical results. A text of n words takes O(n log n) time in
    a single task.
    """
    text = null_to_empty("text")
    metrics = let(
        _split_words(text), lambda words: _compute_metrics(text, words, blocked_words)
    )
    return with_struct_fields(
        documents,
        let(metrics, lambda m: m.withField("failure_bits", _build_failure_bitmask(m))),
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add or replace the ``kept`` flag and the ``policy`` version used to compute it."""
    return rule_results.withColumns(
        {"kept": policy.violations() == 0, "policy": lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of toggling each rule: disabling it if ``enforced`` by the policy, otherwise enabling it.

    ``failing`` counts the documents that fail the rule. ``decided`` and ``decided_words`` count those that fail no
    other enforced rule, so that toggling changes their outcome. ``fails_with`` and ``implies`` are the bitwise OR and
    AND of ``failure_bits`` over the failing documents. Empty input returns no rows.
    """
    counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(rule).alias("rule"), lit(bit).alias("bit"))
        for bit, rule in enumerate(RULES)
    ]
    rule_mask = call_function("shiftleft", lit(1).cast("long"), col("bit"))
    fails_rule = col("failure_bits").bitwiseAND(rule_mask) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not(rule_mask)) == 0
    )
    return (
        counts.select("*", inline(array(*rules)))
        .groupBy(
            "rule", "bit", (rule_mask.bitwiseAND(policy.mask) != 0).alias("enforced")
        )
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_sole_failure, col("documents")).otherwise(0)).alias(
                "decided"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_or(when(fails_rule, col("failure_bits"))).alias("fails_with"),
            bit_and(when(fails_rule, col("failure_bits"))).alias("implies"),
        )
    )


def _build_failure_bitmask(metrics: Column) -> Column:
    bits = (
        when(fails(metrics), 1 << bit).otherwise(0).cast("long")
        for bit, fails in enumerate(RULES.values())
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _split_words(text: Column) -> Column:
    # Splitting on a single literal character bypasses Java's regex engine.
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )
    return array_remove(split(normalized, " "), "")


def _compute_metrics(
    text: Column, words: Column, blocked_words: Sequence[str]
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i + 1))),
        "n_blocked_words": _count_occurrences(text, blocked_words),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Duplicates are found by an O(n log n) sort, which most texts skip."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(windows: Column) -> Column:
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        n_repeated = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            n_repeated
        )

    starts = indices(0, size(words) - WINDOW_WORDS + 1)
    return let(
        transform(
            starts,
            lambda start: xxhash64(*(words[start + n] for n in range(WINDOW_WORDS))),
        ),
        count_repeats,
    )


def _count_occurrences(text: Column, terms: Sequence[str]) -> Column:
    if not terms:
        return lit(0)
    pattern = (
        r"(?<![\p{L}\p{N}])(?:"
        + "|".join(rf"\Q{word.lower()}\E" for word in terms)
        + r")(?![\p{L}\p{N}])"
    )

    def count_matches(lower_text: Column) -> Column:
        contains_any = reduce(
            lambda acc, x: acc | x,
            (lower_text.contains(word.lower()) for word in terms),
        )
        return when(contains_any, regexp_count(lower_text, lit(pattern))).otherwise(0)

    return let(lower(text), count_matches)
