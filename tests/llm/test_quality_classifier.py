import logging
import math
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from lanetally.llm import attention, jobs
from lanetally.llm.quality_classifier import QualityClassifier
from lanetally.llm.words import NON_WHITESPACE_BYTES, TokenizedShard
from lanetally.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_text,
    make_texts_df,
)

# Synthetic spam, exactly one passage long.
SPAM_TEXT = " ".join(["BUY### NOW$$$"] * 24)


def make_text_with_spam(seed: int, passage_index: int) -> str:
    return " ".join(
        [
            generate_text(seed, 48 * passage_index),
            SPAM_TEXT,
            generate_text(-seed, 48 * (7 - passage_index)),
        ]
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            generate_text(seed, 384)
            if seed % 2
            else make_text_with_spam(seed + 1, seed // 2 % 8)
        )
        for seed in range(200)
    ]
    return make_texts_df(spark, texts), create_small_df(
        spark, [(n, n % 2) for n in range(200)], "doc_id long, quality int"
    )


@pytest.fixture(scope="module")
def classifier(examples):
    return QualityClassifier.fit(*examples)


def test_gradient_matches_finite_differences_of_cross_entropy():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) / 3
        for name, w in attention.init_weights(5, rng).items()
    }
    instances = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(perturbed_weights):
        return -np.log(
            np.abs(
                1
                - labels
                - attention.forward(perturbed_weights, instances, sizes).probability
            )
        ).mean()

    for name, gradient in attention.compute_gradient(
        weights, instances, sizes, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = loss(weights | {name: weights[name] + delta}) - loss(
            weights | {name: weights[name] - delta}
        )
        assert 2 * np.sum(gradient * delta) == pytest.approx(loss_diff, rel=1e-4), name


def test_attention_locates_spam_passage_from_document_level_labels(spark, classifier):
    scored = classifier.score(
        make_texts_df(
            spark, [make_text_with_spam(1000 + index, index) for index in range(8)]
        )
    )
    assert collect_ordered_by_id(scored, "predicted", "n_passages", "key_passage") == [
        (0, 8, index) for index in range(8)
    ]
    assert (
        collect_ordered_by_id(
            classifier.score(
                make_texts_df(spark, [generate_text(2000 + n, 384) for n in range(8)])
            ),
            "predicted",
        )
        == [1] * 8
    )


def test_long_text_is_not_truncated(spark, classifier):
    scored = classifier.score(
        make_texts_df(spark, [f"{generate_text(5, 48 * 5000)} {SPAM_TEXT}"])
    )
    assert collect_ordered_by_id(scored, "n_passages", "key_passage") == [(5001, 5000)]


def test_fit_uses_all_passages_without_collecting_them_to_driver(spark, caplog):
    documents = spark.range(150).select(
        col("id").alias("doc_id"), lit(generate_text(1, 48 * 400)).alias("text")
    )
    labels = documents.select("doc_id", (col("doc_id") % 2).alias("quality"))
    tracemalloc.start()
    with caplog.at_level(logging.INFO, "lanetally"):
        QualityClassifier.fit(documents, labels, steps=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        "learning from 60000 passages of 150 documents" in caplog.messages
        and peak_bytes < 5 << 20
    )


def reference_features(text):
    """Yield the feature vector of each passage, using a non-vectorized reference implementation."""
    data = (text or "").encode()
    words = TokenizedShard(pa.array([data], pa.large_binary()), NON_WHITESPACE_BYTES)
    tokens = data.lower().split()
    trigram_counts = Counter(zip(tokens, tokens[1:], tokens[2:]))
    byte_classes = [
        *map(
            str.encode,
            (
                string.ascii_lowercase,
                string.ascii_uppercase,
                string.digits,
                " \t",
                "\n\r",
            ),
        )
    ]
    byte_classes += [
        bytes(range(128, 256)),
        *map(str.encode, string.punctuation),
        bytes(range(256)),
    ]

    def frequencies(values, categories):
        return [values.count(category) / len(values) for category in categories]

    n_passages = math.ceil(len(tokens) / 48)
    for index in range(n_passages):
        positions = range(
            index * len(tokens) // n_passages, (index + 1) * len(tokens) // n_passages
        )
        passage_words = [tokens[pos] for pos in positions]
        passage_bytes = words.data[
            words.starts[positions[0]] : words.ends[positions[-1]]
        ]
        yield np.sqrt(
            frequencies(
                [
                    next(
                        n
                        for n, byte_class in enumerate(byte_classes)
                        if byte in byte_class
                    )
                    for byte in passage_bytes
                ],
                range(len(byte_classes)),
            )
            + frequencies([min(len(word) // 2, 7) for word in passage_words], range(8))
            + frequencies(
                [
                    word == previous
                    for word, previous in zip(passage_words, [None, *passage_words])
                ],
                [True],
            )
            + frequencies(
                [passage_words.count(word) > 1 for word in passage_words], [True]
            )
            + frequencies(
                [trigram_counts[tuple(tokens[pos : pos + 3])] > 1 for pos in positions],
                [True],
            )
            + [len(passage_words) / 48]
            + frequencies((words.hashes()[positions] % 128).tolist(), range(128))
        )


def test_scores_match_reference_implementation(spark, classifier):
    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def reference_score(text, w=classifier.weights):
        embeddings = [
            np.tanh(passage @ w["encoder"] + w["encoder_bias"])
            for passage in reference_features(text)
        ]
        attention_weights = [
            math.exp(
                (np.tanh(h @ w["content"]) * sigmoid(h @ w["gate"])) @ w["relevance"]
            )
            for h in embeddings
        ]
        pooled = sum(
            weight * h for weight, h in zip(attention_weights, embeddings)
        ) / sum(attention_weights)
        return sigmoid(pooled @ w["head"] + w["head_bias"][0])

    texts = [
        *EDGE_CASE_TEXTS[3:],
        make_text_with_spam(1, 3),
        *(generate_text(seed, 37 * seed) for seed in range(1, 6)),
    ]
    scores = collect_ordered_by_id(
        classifier.score(make_texts_df(spark, texts)), "score"
    )
    assert scores == pytest.approx(list(map(reference_score, texts)), abs=1e-5)


def test_key_passage_ties_resolve_to_first_passage(spark, classifier):
    repeated_spam_text = " ".join(
        [
            generate_text(1, 48),
            SPAM_TEXT,
            generate_text(2, 48),
            SPAM_TEXT,
            generate_text(3, 48 * 4),
        ]
    )
    assert collect_ordered_by_id(
        classifier.score(make_texts_df(spark, [repeated_spam_text])), "key_passage"
    ) == [1]


def test_blank_texts_score_zero_and_edge_case_scores_are_valid_probabilities(
    spark, classifier
):
    scores = collect_ordered_by_id(
        classifier.score(make_texts_df(spark, EDGE_CASE_TEXTS)), "score"
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


def test_training_sample_is_independent_of_partitioning_and_duplicates(examples):
    documents, labels = examples
    baseline = QualityClassifier.fit(documents, labels, max_documents=50, steps=5)
    duplicated_dfs = (df.union(df).repartition(5) for df in examples)
    refitted = QualityClassifier.fit(*duplicated_dfs, max_documents=50, steps=5)
    assert all(
        np.array_equal(baseline.weights[name], refitted.weights[name])
        for name in baseline.weights
    )


def test_all_texts_score_one_half_when_labels_are_null(examples):
    documents, labels = examples
    untrained = QualityClassifier.fit(
        documents, labels.withColumn("quality", lit(None).cast("int"))
    )
    assert set(
        collect_ordered_by_id(untrained.score(documents), "score", "predicted")
    ) == {(0.5, 1)}


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    scored = jobs.quality_scores(spark, sample_tables).where("held_out")
    labeled = scored.join(jobs.read_table(spark, sample_tables, "labels"), "doc_id")
    positive_rate = dict(labeled.groupBy("quality").avg("predicted").collect())
    assert positive_rate[1] > 0.97 and positive_rate[0] < 0.1


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables, tmp_path):
    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("quality")
    ).otherwise(col("quality"))
    labels = jobs.read_table(spark, sample_tables, "labels")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    scores = [
        collect_ordered_by_id(jobs.quality_scores(spark, str(data_dir)), "score")
        for data_dir in (sample_tables, tmp_path)
    ]
    assert scores[0] == scores[1]
