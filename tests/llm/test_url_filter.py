"""Tests for URL filter rules and the URL model. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from lanetally.llm import jobs, jobs_sql
from lanetally.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    Rule,
    apply_rules,
    filter_urls,
)
from lanetally.llm.url_model import CALIBRATION_FOLDS, UrlModel, extract_address
from lanetally.runtime import create_small_df
from tests.llm.corpus import assert_columns_match_sql, collect_ordered_by_id

WORDS = {
    False: ["garden", "recipes", "history", "science"],
    True: ["casino", "pills", "jackpot", "xxx"],
}


def generate_url(rng, is_spam, domain):
    first, second = rng.choices(WORDS[is_spam], k=2)
    return f"https://{first}{rng.randrange(50)}.{domain}/{second}/{rng.randrange(1000)}"


def make_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def test_hosts_paths_and_rules_match_sql(spark, any_corpus):
    verdicts = jobs.url_verdicts(spark, any_corpus)
    assert_columns_match_sql(verdicts, jobs_sql.MATCHING_URL_RULES, any_corpus)
    rule_verdicts = {(rule.host + rule.path, rule.verdict) for rule in jobs.URL_RULES}
    assert set(collect_ordered_by_id(verdicts, "rule", "verdict")) <= rule_verdicts | {
        (None, ALLOW),
        (None, BLOCK),
    }


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule(BLOCK, "org", "/abc"),
        Rule(ALLOW, "ab.org", "/"),
        Rule(ALLOW, "net"),
        Rule(BLOCK, "NET"),
    ]
    assert collect_ordered_by_id(
        apply_rules(make_pages_df(spark, ["x://ab.org/abc", "x://net/"]), rules),
        "verdict",
    ) == [ALLOW, BLOCK]
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(make_pages_df(spark, []), [Rule("maybe", "org")])


def test_large_rule_table_matches_brute_force_search(spark):
    rng = random.Random(4)
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), f"site{n}.example") for n in range(60_000)
    ]
    rules += [
        Rule(rng.choice([ALLOW, BLOCK]), "example", f"/user/{n}") for n in range(40_000)
    ]
    urls = [
        f"https://www.site{rng.randrange(90_000)}.example/user/{rng.randrange(10**9)}"
        for _ in range(30)
    ]
    urls += [
        urls[0],
        "https://site7.example/",
        "https://xsite7.example/",
        f"https://{'a.' * 20_000}site7.example/",
    ]

    def find_longest_match(url):
        host = url.split("/")[2]
        path = "/" + url.split("/", 3)[3]
        matches = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host)),
            default=None,
        )
        return (best.host + best.path, best.verdict) if best else (None, None)

    result_df = apply_rules(
        make_pages_df(spark, urls), create_small_df(spark, rules, RULE_SCHEMA)
    )
    assert collect_ordered_by_id(result_df, "rule", "verdict") == list(
        map(find_longest_match, urls)
    )


def test_log_ratios_match_recursive_witten_bell_reference(spark, setting):
    rng = random.Random(1)
    rows = [
        (generate_url(rng, is_spam, "example.org"), is_spam)
        for is_spam in [False, True] * 30
    ]
    examples = create_small_df(spark, rows, "url string, rejected boolean")
    train_df = examples.where(
        pmod(xxhash64(extract_address("url")), lit(CALIBRATION_FOLDS)) != 0
    )

    def extract_ngrams(address):
        padded = f"\n\n\n{address}\n".replace("é", " ")
        return [(padded[end - 3 : end], padded[end]) for end in range(3, len(padded))]

    successors = defaultdict(Counter)
    for address, is_spam in train_df.select(
        extract_address("url"), "rejected"
    ).collect():
        for context, character in extract_ngrams(address):
            for start in range(4):
                successors[is_spam, context[start:]][character] += 1

    def probability(is_spam, context, character):
        backoff = probability(is_spam, context[1:], character) if context else 1 / 96
        counts = successors[is_spam, context]
        return (
            (counts[character] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    def mean_log_ratio(address):
        log_ratios = [
            math.log(probability(True, *ngram) / probability(False, *ngram))
            for ngram in extract_ngrams(address)
        ]
        return sum(log_ratios) / len(log_ratios)

    urls = [
        "http://casino.example.org/gardé?x",
        "no scheme",
        None,
        "http://q/" + "xy" * 20_000,
    ]
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        scored = (
            UrlModel.fit(examples, context_chars=3)
            .score(make_pages_df(spark, urls))
            .collect()
        )
    assert len(scored) == 4 and all(
        row.log_ratio == pytest.approx(mean_log_ratio(row.address), abs=1e-6)
        for row in scored
    )


def test_model_generalizes_rules_to_unmatched_hosts(spark):
    rng = random.Random(2)
    domains = {False: "a.example", True: "b.example"}
    unmatched_urls = [
        generate_url(rng, is_spam, "c.example") for is_spam in [False, True] * 50
    ]
    matched_urls = [
        generate_url(rng, is_spam, domains[is_spam]) for is_spam in [False, True] * 200
    ]
    pages = make_pages_df(
        spark, [*unmatched_urls, *matched_urls, "https://casino1.a.example/pills/1"]
    )
    verdicts = collect_ordered_by_id(
        filter_urls(pages, [Rule(ALLOW, "a.example"), Rule(BLOCK, "b.example")]),
        "verdict",
    )
    assert verdicts == [ALLOW, BLOCK] * 250 + [ALLOW]


@pytest.mark.parametrize("mark", ["?", "#"])
def test_query_and_fragment_are_used_by_model_but_ignored_by_rules(spark, mark):
    def make_url(index):
        return f"https://example.org/page{mark}topic={WORDS[index % 2][index // 2 % 4]}&n={index}"

    model = UrlModel.fit(
        create_small_df(
            spark,
            [(make_url(n), n % 2 == 1) for n in range(200)],
            "url string, rejected boolean",
        )
    )
    pages = make_pages_df(spark, map(make_url, range(200, 208)))
    result_df = filter_urls(pages, [Rule(BLOCK, "example.org", f"/page{mark}")], model)
    assert (
        collect_ordered_by_id(result_df, "path", "rule", "verdict")
        == [("/page", None, ALLOW), ("/page", None, BLOCK)] * 4
    )


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    rng = random.Random(3)
    rows = [
        (generate_url(rng, is_spam, "example"), rng.random() < (0.1, 0.7)[is_spam])
        for is_spam in [0, 1] * 2000
    ]
    model = UrlModel.fit(create_small_df(spark, rows, "url string, rejected boolean"))
    scored_df = model.score(
        make_pages_df(
            spark, [generate_url(rng, is_spam, "example") for is_spam in [0, 1] * 1000]
        )
    )
    true_probability = when(col("address").rlike("|".join(WORDS[True])), 0.7).otherwise(
        0.1
    )
    bins = (
        scored_df.groupBy(col("p_rejected") > 0.4)
        .agg(avg("p_rejected"), avg(true_probability))
        .collect()
    )
    assert len(bins) == 2 and all(
        predicted == pytest.approx(expected, abs=0.1) for _, predicted, expected in bins
    )
