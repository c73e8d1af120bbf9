import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, upper

from lanetally.llm import jobs
from lanetally.llm.language import LanguageProfiles, compute_text_profiles
from lanetally.runtime import create_small_df
from tests.llm.corpus import collect_ordered_by_id, generate_text, make_texts_df

# Synthetic training sentences.
EXAMPLES = [
    ("the weather on the northern road is worse than they thought", "en"),
    ("das Wetter auf der nördlichen Straße ist schlechter als gedacht", "de"),
    ("погода на северной дороге хуже чем они думали", "ru"),
    ("12345", "digits"),
    (None, "null"),
    ("unlabelled", None),
]


@pytest.fixture(scope="module")
def examples(spark):
    return create_small_df(spark, EXAMPLES, "text string, lang string")


def reference_profile(text):
    """Compute a normalized 128-dimensional profile, one trigram at a time."""

    def encode_char(char, position):
        bits = np.unpackbits(
            np.frombuffer(hashlib.shake_128(char.encode()).digest(16), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * (2 - position))

    padded = (
        " " + "".join(char if char.isalpha() else " " for char in text.lower()) + " "
    )
    trigrams = Counter(
        padded[start : start + 3]
        for start in range(len(padded) - 2)
        if padded[start + 1] != " "
    )
    profile = sum(
        count.bit_length()
        * np.prod(
            [encode_char(char, position) for position, char in enumerate(trigram)],
            axis=0,
        )
        for trigram, count in trigrams.items()
    )
    return profile / np.linalg.norm(profile)


@pytest.mark.parametrize("piece", [7, 1_000_000])
def test_profile_matches_reference_regardless_of_chunk_size(monkeypatch, piece):
    monkeypatch.setattr("lanetally.llm.language._CHARACTERS_AT_ONCE", piece)
    text = generate_text(1, 400)
    assert compute_text_profiles([b"other", text.upper().encode(), b""], 128)[
        1
    ] == pytest.approx(reference_profile(text))


def test_predictions_match_reference_cosine_similarity(spark):
    rows = [
        *EXAMPLES[:3],
        EXAMPLES[0],
        *((generate_text(n, 30), ["en", "de", "xx"][n % 3]) for n in range(9)),
    ]
    prototypes = {
        label: sum(reference_profile(text) for text, lang in rows if lang == label)
        for _, label in rows
    }

    def expected_prediction(text):
        cosine, label = max(
            (reference_profile(text) @ vector / np.linalg.norm(vector), label)
            for label, vector in prototypes.items()
        )
        return label, pytest.approx(cosine, abs=1e-5)

    texts = [
        "the northern weather",
        "северная дорога",
        generate_text(2, 30),
        generate_text(2, 30),
        generate_text(50, 200),
    ]
    model = LanguageProfiles.fit(
        create_small_df(spark, rows, "text string, lang string"), dimensions=128
    )
    assert collect_ordered_by_id(
        model.identify(make_texts_df(spark, texts)), "lang_pred", "score"
    ) == list(map(expected_prediction, texts))


def test_handles_unseen_texts_and_texts_without_letters(spark, examples):
    texts = [
        "They thought the other north",
        "SCHLECHTE STRASSEN",
        "северная дорога",
        "ther " * 300_000,
    ]
    texts += [None, "", "12 - 3 \U0001f600 \u0301"]
    predictions = collect_ordered_by_id(
        LanguageProfiles.fit(examples).identify(make_texts_df(spark, texts)),
        "lang_pred",
        "score",
    )
    assert [language for language, _ in predictions] == [
        "en",
        "de",
        "ru",
        "en",
        "und",
        "und",
        "und",
    ]
    assert all(0 < score <= 1 for _, score in predictions[:4]) and all(
        score == 0 for _, score in predictions[4:]
    )


def test_model_is_independent_of_partitioning_and_breaks_ties_by_label(spark, examples):
    duplicated_df = examples.union(examples.withColumn("lang", upper("lang")))
    model = LanguageProfiles.fit(duplicated_df)
    assert np.array_equal(
        model.prototypes, LanguageProfiles.fit(duplicated_df.repartition(5)).prototypes
    )
    assert collect_ordered_by_id(
        model.identify(make_texts_df(spark, ["the weather"])), "lang_pred"
    ) == ["EN"]


def test_empty_training_set_predicts_undetermined(spark, examples):
    predictions_df = LanguageProfiles.fit(examples.limit(0)).identify(
        make_texts_df(spark, ["some words"])
    )
    assert collect_ordered_by_id(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    predictions_df = jobs.document_languages(spark, sample_tables).where("held_out")
    labeled_df = predictions_df.join(
        jobs.read_table(spark, sample_tables, "documents"), "doc_id"
    )
    assert (
        labeled_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
