import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetally.llm import jobs, jobs_sql
from lanetally.llm.decontamination import find_contamination, replace_contaminated_spans
from lanetally.llm.fm_index import ABSENT, PADDING, FmIndex, build_suffix_array
from lanetally.runtime import create_small_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_ordered_by_id,
    generate_text,
    make_texts_df,
)

SEQUENCES = st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=150)


@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(sequence):
    terminated = [*sequence, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@given(
    SEQUENCES,
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=4), min_size=1, max_size=6
    ),
)
def test_fm_index_matches_linear_scan(sequence, phrases):
    encoded_phrases = (
        [word if word in sequence else ABSENT for word in words] for words in phrases
    )
    rows = [words + [PADDING] * (4 - len(words)) for words in encoded_phrases]
    index = FmIndex(np.array(sequence, int))
    matched_ids, ranges = index.search_backward(np.array(rows))
    actual = sorted(
        (matched_ids[range_idx], start)
        for range_idx, start in zip(*index.locate(ranges))
    )
    candidates = (
        (phrase_id, start, words)
        for phrase_id, words in enumerate(phrases)
        for start in range(len(sequence))
    )
    assert actual == [
        (phrase_id, start)
        for phrase_id, start, words in candidates
        if sequence[start:][: len(words)] == words
    ]


def test_hits_match_sql(spark, any_corpus):
    overlap_df = jobs.benchmark_overlap(spark, any_corpus)
    assert not overlap_df.where("contaminated").isEmpty()
    assert_columns_match_sql(overlap_df, jobs_sql.BENCHMARK_HITS, any_corpus)


def test_result_is_independent_of_block_and_shard_size(spark, awkward_corpus):
    tables = [
        jobs.read_table(spark, awkward_corpus, name)
        for name in ("documents", "benchmark")
    ]
    baseline_df = find_contamination(*tables)
    sharded_df = find_contamination(
        *tables, block_bytes=100, shard_bytes=300, broadcast_bytes=300
    )
    assert collect_ordered_by_id(
        sharded_df, "n_words", "n_hit", "spans", "items"
    ) == collect_ordered_by_id(baseline_df, "n_words", "n_hit", "spans", "items")


def test_multiple_blocks_use_one_scan_without_materializing_text(spark, sample_tables):
    documents_df, benchmark_df = (
        jobs.read_table(spark, sample_tables, name)
        for name in ("documents", "benchmark")
    )
    assert sum(map(len, collect_ordered_by_id(benchmark_df, "text"))) > 6 * 1_000
    multi_block_df = find_contamination(documents_df, benchmark_df, block_bytes=1_000)
    plan = multi_block_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "ExistingRDD" not in plan
    )
    assert collect_ordered_by_id(
        multi_block_df, "spans", "items"
    ) == collect_ordered_by_id(
        find_contamination(documents_df, benchmark_df), "spans", "items"
    )


def test_spans_are_merged_across_items_and_replaced_by_code_point_offset(spark):
    items = [
        ("a", "one two three"),
        ("b", "three four"),
        ("c", "five"),
        ("d", "two"),
        ("e", "né né"),
    ]
    benchmark_df = create_small_df(spark, items, "item_id string, text string")
    documents_df = make_texts_df(
        spark,
        [
            "\U0001f600 One, two three-four five! Né né.",
            None,
            "one two",
            "three",
            "five",
        ],
    )
    for block_bytes in (12, 1000):
        result_df = find_contamination(
            documents_df, benchmark_df, block_bytes=block_bytes
        )
        cleaned = collect_ordered_by_id(
            result_df.withColumn("text", replace_contaminated_spans("|")),
            "text",
            "n_hit",
            "items",
        )
        assert cleaned == [
            ("\U0001f600 |.", 7, list("abcde")),
            (None, 0, []),
            ("one |", 1, ["d"]),
            ("three", 0, []),
            ("|", 1, ["c"]),
        ]


def test_finds_item_at_end_of_long_repetitive_text(spark):
    benchmark_df = create_small_df(
        spark, [(1, generate_text(1, 12))], "item_id long, text string"
    )
    result_df = find_contamination(
        make_texts_df(spark, ["la " * 400_000 + generate_text(1, 12)]), benchmark_df
    )
    assert [
        (span.first_word, span.end_word)
        for span in collect_ordered_by_id(result_df, "spans")[0]
    ] == [(400_000, 400_012)]


@pytest.mark.parametrize("items", [[], [(1, None), (2, " ... ")]])
def test_benchmark_without_words_flags_no_documents(spark, items):
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    for texts, num_words in (([None, ""], 0), (["two words"], 2)):
        result_df = find_contamination(make_texts_df(spark, texts), benchmark_df)
        assert set(
            collect_ordered_by_id(result_df, "n_words", "n_hit", "contaminated")
        ) == {(num_words, 0, False)}
