"""Tests for the corpus pipeline and for edge cases all operators and stages must handle. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lanetally.cli import discover_jobs as jobs_of
from lanetally.cli import main
from lanetally.llm import jobs
from lanetally.llm.chat import build_chat_windows
from lanetally.llm.conversation_repair import repair_conversations
from lanetally.llm.decontamination import find_contamination
from lanetally.llm.html_extraction import extract_main_text
from lanetally.llm.language import LanguageProfiles
from lanetally.llm.licenses import LicenseIndex
from lanetally.llm.packing import pack_sequences
from lanetally.llm.quality_classifier import QualityClassifier
from lanetally.llm.quality_rules import RULES, apply_policy, evaluate_rules
from lanetally.llm.token_ids import TokenEncoder
from lanetally.llm.url_filter import filter_urls
from lanetally.runtime import materialize
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_by_id, generate_text

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted kept n_words failure_bits spans items contaminated matches labels lang_pred host path rule "
    "verdict address log_ratio id row size place copies pattern version digest class_id tokens segment quality "
    "draw block turns conversation cost"
).split()

JOBS_REQUIRING_MANIFEST = (jobs.verified_documents, jobs.manifest_differences)
JOBS = [
    *(job for job in jobs_of([jobs]).values() if job not in JOBS_REQUIRING_MANIFEST),
    corpus_pipeline.run,
]

OPERATORS = {
    "classifier": (
        "documents",
        lambda df, read: QualityClassifier.fit(df, read("labels"), steps=5).score(df),
    ),
    "rules": ("documents", lambda df, read: apply_policy(evaluate_rules(df))),
    "decontamination": (
        "documents",
        lambda df, read: find_contamination(df, read("benchmark")),
    ),
    "licenses": ("documents", lambda df, read: LicenseIndex.fit(df).scan(df)),
    "languages": ("documents", lambda df, read: LanguageProfiles.fit(df).identify(df)),
    "extraction": ("pages", lambda df, read: extract_main_text(df)),
    "urls": ("pages", lambda df, read: filter_urls(df, jobs.URL_RULES)),
    "chat": ("conversations", lambda df, read: build_chat_windows(df)),
    "packing": ("documents", lambda df, read: pack_sequences(df, TokenEncoder())),
    "repair": ("conversations", lambda df, read: repair_conversations(df)),
}


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit("own") for name in [*CONFLICTING_COLUMNS, "odd.`name"]}
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a test data directory and the document IDs that each filter stage is expected to drop."""
    clean = [generate_text(seed, 120 + seed) for seed in range(60)]
    texts_by_stage = {
        "clean": clean,
        "quality_classifier": [
            None,
            "",
            *("### ".join(generate_text(100 + seed, 90).split()) for seed in range(30)),
        ],
        "quality_rules": [generate_text(202, 150) + f" {generate_text(203, 22)}" * 2],
        "near_duplicates": [clean[0], clean[0], clean[1] + " more"],
        "decontamination": [f"{generate_text(300, 100)} {generate_text(301, 12)}"],
    }
    texts = [
        (stage, text)
        for stage, stage_texts in texts_by_stage.items()
        for text in stage_texts
    ]
    documents = [
        (n, text, "xx", "abc"[n % 3], len(text or ""))
        for n, (_, text) in enumerate(texts)
    ]
    labels = [
        (n, int(stage != "quality_classifier")) for n, (stage, _) in enumerate(texts)
    ]
    tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, generate_text(301, 12))],
    }
    ids_by_stage = {
        stage: {n for n, (text_stage, _) in enumerate(texts) if text_stage == stage}
        for stage in texts_by_stage
    }
    return corpus.write(tmp_path_factory.mktemp("planted"), **tables), ids_by_stage


def test_stages_drop_expected_documents_and_mix_matches_source_weights(
    spark, planted, tmp_path
):
    data_dir, ids_by_stage = planted
    mix_df = corpus_pipeline.run(spark, data_dir, output_dir=str(tmp_path))
    remaining_ids = set().union(*ids_by_stage.values())
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = jobs.read_table(spark, str(tmp_path), stage)
        remaining_ids = remaining_ids - ids_by_stage[stage]
        assert stage_df.columns == corpus.SCHEMAS[
            "documents"
        ].names and collect_ordered_by_id(stage_df, "doc_id") == sorted(
            remaining_ids
        ), stage
    word_counts = Counter()
    for row in mix_df.collect():
        assert row.doc_id in ids_by_stage["clean"]
        word_counts[row.source] += len(row.text.split())
    assert [
        word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.015)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_edge_cases_and_duplicates_and_preserve_extra_columns(
    spark, planted, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_text(7, 200), generate_text(8, 60_000)]
    df = corpus.make_texts_df(spark, texts).withColumn(
        "source", lit(None).cast("string")
    )
    df = add_conflicting_columns(df.union(df).union(df.withColumn("doc_id", lit(None))))
    result = stage(spark, materialize(df), planted[0])
    assert result.columns[: len(df.columns)] == df.columns
    rows = result.collect()
    assert {row.text for row in rows} >= set(texts[-2:]) and {
        row[name] for row in rows for name in CONFLICTING_COLUMNS
    } == {"own"}


@pytest.mark.parametrize(("table", "operator"), OPERATORS.values(), ids=OPERATORS)
def test_extra_columns_do_not_affect_results(spark, awkward_corpus, table, operator):
    def read(name):
        return jobs.read_table(spark, awkward_corpus, name)

    expected_df = operator(read(table), read)
    actual_df = operator(add_conflicting_columns(read(table)), read)
    assert len(set(actual_df.columns)) == len(actual_df.columns)
    assert sorted(
        map(repr, actual_df.select(*expected_df.columns).collect())
    ) == sorted(map(repr, expected_df.collect()))


@pytest.mark.parametrize("name", ["licenses", "languages", "urls"])
def test_duplicate_rows_get_identical_results(spark, awkward_corpus, name):
    table, operator = OPERATORS[name]
    df = jobs.read_table(spark, awkward_corpus, table)
    result_counts = Counter(map(repr, operator(df.union(df), None).collect()))
    assert len(result_counts) == df.count() and set(result_counts.values()) == {2}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return corpus.write(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_empty_results(run_job, empty_corpus, job):
    assert len(run_job(job, empty_corpus)[1]) == 0


@pytest.fixture(scope="module")
def null_corpus(tmp_path_factory):
    return corpus.write(
        tmp_path_factory.mktemp("nulls"), **dict.fromkeys(corpus.SCHEMAS, [(1,), (2,)])
    )


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_rows_with_all_nulls_except_id(run_job, null_corpus, job):
    expected = {jobs.rule_ablations: len(RULES), corpus_pipeline.run: 0}
    expected |= {jobs.dataset_manifest: 1, jobs.training_sequences: 1}
    assert len(run_job(job, null_corpus)[1]) == expected.get(job, 2)


def test_job_runs_from_cli(spark, awkward_corpus, capsys):
    main(["rule_ablations", awkward_corpus], [jobs])
    assert "too_few_words" in capsys.readouterr().out
