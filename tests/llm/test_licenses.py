import math
import random
import re

import pytest

from lanetally.llm import jobs, jobs_sql
from lanetally.llm.license_templates import TEMPLATES, Template
from lanetally.llm.licenses import LicenseIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    collect_ordered_by_id,
    generate_text,
    make_texts_df,
)

# A synthetic license notice.
LICENSE_TEMPLATE = Template(
    "own",
    "anyone may quietly reuse these invented words forever",
    ("quietly reuse", "forever"),
)


def scan(spark, texts, templates=TEMPLATES):
    documents_df = make_texts_df(spark, texts)
    return LicenseIndex.fit(documents_df, templates).scan(documents_df)


def test_base_phrases_match_sql(spark, any_corpus):
    findings_df = jobs.license_findings(spark, any_corpus)
    assert_columns_match_sql(findings_df, jobs_sql.BASE_LICENSE_POSITIONS, any_corpus)
    for base_labels, labels, score in collect_ordered_by_id(
        findings_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, 30)}\n# {template.text.upper()}\n{generate_text(-n, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert collect_ordered_by_id(scan(spark, texts), "labels", "score") == [
        (template.label, 1) for template in TEMPLATES
    ]


def test_edited_notice_matches_only_with_key_phrases_in_position(spark):
    should_match = {
        "anyone at Example Ltd may quietly reuse all these invented words forever": True,
        "anyone may quietly reuse these splendid words forever": True,
        "anyone may quietly reuse these invented words briefly": False,
        "anyone may reuse quietly these invented words forever": False,
        "a b quietly reuse c d e forever": False,
        f"anyone may quietly reuse these invented words {generate_text(1, 20)} forever": False,
        "anyone may quietly reuse these invented words": False,
        "forever": False,
    }
    scores = collect_ordered_by_id(
        scan(
            spark,
            [*should_match, *(generate_text(n, 5) for n in range(100))],
            [LICENSE_TEMPLATE],
        ),
        "score",
    )
    assert [score > 0 for score in scores[: len(should_match)]] == list(
        should_match.values()
    ) and scores[1] < scores[0] == 1


def test_matches_and_scores_equal_brute_force_search(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    def perturb(text):
        return " ".join(
            rng.choice([word] * 25 + ["", "other", f"{word} a b c d"])
            for word in text.split()
        )

    def find_positions(phrase, words):
        return [
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]

    def idf(word):
        return math.log((len(texts) + 2) / (sum(word in words for words in corpus) + 1))

    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 5)} {perturb(template.text)} {generate_text(-n, 3)}"
        for n, template in enumerate(TEMPLATES * 4)
    ]
    texts += texts[:10]
    corpus = list(map(tokenize, texts))
    expected = [{} for _ in texts]
    for template_idx, template in enumerate(TEMPLATES):
        notice, phrases = tokenize(template.text), list(
            map(tokenize, template.key_phrases or [template.text])
        )
        offsets = [find_positions(phrase, notice)[0] for phrase in phrases]
        ranked_by_idf = sorted(
            enumerate(map(idf, notice)), key=lambda posting: -posting[1]
        )
        pivot = next(
            posting
            for posting in ranked_by_idf
            if 0 <= posting[0] - offsets[0] < len(phrases[0])
        )
        postings = dict(
            [pivot, *(posting for posting in ranked_by_idf if posting != pivot)][:12]
        )
        for words, matches in zip(corpus, expected):
            for start in find_positions(phrases[0], words):

                def occurs_near(phrase, offset, words=words, origin=start - offsets[0]):
                    return any(
                        abs(position - origin - offset) <= 6
                        for position in find_positions(phrase, words)
                    )

                score = sum(
                    postings[idx] for idx in postings if occurs_near([notice[idx]], idx)
                ) / sum(postings.values())
                if score >= 0.6 and all(map(occurs_near, phrases, offsets)):
                    matches[start, template_idx, template.label] = score

    actual = [
        {match[:3]: match.score for match in matches}
        for matches in collect_ordered_by_id(scan(spark, texts), "matches")
    ]
    assert actual == list(map(pytest.approx, expected))
    assert any(score < 1 for matches in actual for score in matches.values())


def test_lookup_starts_with_word_of_lowest_document_frequency(spark):
    for common, rare in (("quietly", "reuse"), ("reuse", "quietly")):
        index = LicenseIndex.fit(
            make_texts_df(spark, [common] * 3 + [f"{rare} " * 9]), [LICENSE_TEMPLATE]
        )
        assert index.vocabulary[index.postings[0].words[0]].as_py() == rare.encode()


def test_edge_case_texts_have_no_license_and_long_text_is_fully_scanned(spark):
    matches = collect_ordered_by_id(
        scan(spark, [*EDGE_CASE_TEXTS, "cc by " * 200_000 + "nc"]), "matches"
    )
    assert not any(matches[:-1]) and [
        (match.word, match.label) for match in matches[-1]
    ] == [(399_998, "cc-by-nc")]


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan(spark, [], [LICENSE_TEMPLATE._replace(key_phrases=("loudly",))])
