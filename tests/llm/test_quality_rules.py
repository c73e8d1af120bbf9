import re

import pytest

from lanetally.llm import jobs, jobs_sql
from lanetally.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_ordered_by_id,
    generate_text,
    make_texts_df,
)

CLEAN_TEXT = generate_text(1, 100)
INSULTS = ("idiot", "loser", "moron", "trash")

# Synthetic texts, each corrupted to fail exactly the rules listed in its key.
TEXTS_BY_FAILED_RULES = {
    (): CLEAN_TEXT,
    ("too_few_words", "under_fifty_words"): generate_text(2, 9),
    (
        "repeated_windows",
    ): f"{generate_text(3, 60)} {generate_text(4, 8)} and {generate_text(4, 8)}".replace(
        "\n", ""
    ),
    ("many_symbols",): CLEAN_TEXT + " " + "#" * 11,
    ("duplicate_lines", "some_duplicate_lines"): "".join(
        f"Home\nTop\nline {n} here\n" for n in range(20)
    ),
    ("odd_word_length",): CLEAN_TEXT + " " + "z" * 1500,
    ("shouting",): CLEAN_TEXT.upper(),
    ("stuttering",): " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    ("abusive",): f"You IDIOT, {CLEAN_TEXT} moron!",
    ("under_fifty_words",): f"{generate_text(5, 45)} closer idiotic trash",
}


def failed_rules(bits):
    return tuple(rule for bit, rule in enumerate(RULES) if bits >> bit & 1)


def test_metrics_match_sql(spark, any_corpus):
    assert_columns_match_sql(
        jobs.rule_verdicts(spark, any_corpus), jobs_sql.RULE_MEASUREMENTS, any_corpus
    )


def test_each_rule_sets_its_own_bit(spark):
    bits = collect_ordered_by_id(
        evaluate_rules(make_texts_df(spark, TEXTS_BY_FAILED_RULES.values()), INSULTS),
        "failure_bits",
    )
    assert list(map(failed_rules, bits)) == list(TEXTS_BY_FAILED_RULES)


def test_no_words_are_blocked_by_default(spark):
    notice_df = make_texts_df(
        spark,
        [f"Trash is collected on Mondays, so put your trash out early. {CLEAN_TEXT}"],
    )
    assert collect_ordered_by_id(
        apply_policy(evaluate_rules(notice_df), STRICT_POLICY), "kept"
    ) == [True]
    assert collect_ordered_by_id(
        apply_policy(evaluate_rules(notice_df, INSULTS)), "kept"
    ) == [True]


def test_overlapping_repeats_count_each_word_once_even_in_long_text(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        " ".join(map(str, [*range(200_000), *range(7)])),
    ]
    assert collect_ordered_by_id(
        evaluate_rules(make_texts_df(spark, texts)), "n_repeat_words"
    ) == [0, 6, 10, 14]


def test_policies_apply_to_stored_rule_results_without_text_column(spark, tmp_path):
    evaluate_rules(make_texts_df(spark, TEXTS_BY_FAILED_RULES.values()), INSULTS).drop(
        "text"
    ).write.parquet(f"{tmp_path}/ledger")
    for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY):
        verdicts = collect_ordered_by_id(
            apply_policy(spark.read.parquet(f"{tmp_path}/ledger"), policy),
            "kept",
            "policy",
        )
        assert verdicts == [
            (not set(failed) & set(policy.rules), policy.version)
            for failed in TEXTS_BY_FAILED_RULES
        ]
    with pytest.raises(ValueError, match="unknown rules"):
        Policy("v0", ("misspelt",)).violations()


def test_ablations_match_policy_with_each_rule_toggled(spark, any_corpus):
    rule_results_df = evaluate_rules(jobs.read_table(spark, any_corpus, "documents"))
    rows = [
        (set(failed_rules(bits)), n_words)
        for bits, n_words in collect_ordered_by_id(
            rule_results_df, "failure_bits", "n_words"
        )
    ]
    ablations = compute_rule_ablations(rule_results_df).collect()
    assert {row.rule for row in ablations} == RULES.keys()
    for row in ablations:
        toggled_rules = set(STANDARD_POLICY.rules) ^ {row.rule}
        changed = [
            n_words
            for failed, n_words in rows
            if bool(failed & toggled_rules) != bool(failed & set(STANDARD_POLICY.rules))
        ]
        failing = [failed for failed, _ in rows if row.rule in failed]
        assert (row.failing, row.decided, row.decided_words) == (
            len(failing),
            len(changed),
            sum(changed),
        )
        assert row.enforced == (row.rule in STANDARD_POLICY.rules)
        assert set(failed_rules(row.fails_with or 0)) == set().union(*failing)


def test_plan_has_no_python_udf_or_shuffle_and_computes_metrics_once(
    spark, sample_tables
):
    filtered_df = apply_policy(
        evaluate_rules(jobs.read_table(spark, sample_tables, "documents"))
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("[#*$%&|<>]") == 1
    )
