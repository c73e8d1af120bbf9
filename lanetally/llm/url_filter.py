"""Filter pages by URL using explicit rules, falling back to a model trained on the rules' verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lanetally.llm.columns import ascii_lower, indices, let, url_host, url_path
from lanetally.llm.url_model import UrlModel, extract_address
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import (
    materialize,
    materialize_with_metrics,
    create_small_df,
    get_parallelism,
)

ALLOW, BLOCK = "allow", "block"
BLOCK_THRESHOLD = 0.5
RULE_SCHEMA = "verdict string, host string, path string"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path``, and the ``rule`` matching ``url`` with its ``verdict`` (null if unmatched).

    ``rules`` can be a table of any size. The longest match takes precedence; ties go to the longer host, then to
    ``block``. A null URL or one without ``://`` has an empty host and path, and matches no rule.
    """
    return _join_url_results(pages, _match_url_rules(pages, rules))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel | None = None,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Assign each row the ``verdict`` of its rule. Unmatched rows are blocked if ``p_rejected`` exceeds ``threshold``.

    Adds or replaces the columns of ``apply_rules`` and the model's ``log_ratio`` and ``p_rejected``. If no model is
    given, one is fitted on all URLs that match a rule; if none match, everything is allowed. Each distinct URL is
    scored once. Scoring generates one row per character, so very long URLs are expensive.
    """
    matches = materialize(
        _match_url_rules(pages, rules).withColumn("address", extract_address("url"))
    )
    model = model or UrlModel.fit(
        matches.select("url", (col("verdict") == BLOCK).alias("rejected"))
    )
    model_verdict = when(col("p_rejected") > threshold, BLOCK).otherwise(ALLOW)
    scored = matches.join(model.score(matches).hint("merge"), "address").drop("address")
    return _join_url_results(
        pages, scored.withColumn("verdict", coalesce("verdict", model_verdict))
    )


def _match_url_rules(pages: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Return each distinct ``url`` with the columns of ``apply_rules``.

    Joins on each host suffix, then on one path prefix per distinct prefix length among that suffix's rules. The cost
    per URL therefore does not grow with the number of rules.
    """
    spark = pages.sparkSession
    rules_df = (
        rules
        if isinstance(rules, DataFrame)
        else create_small_df(spark, rules, RULE_SCHEMA)
    )
    rules_df = rules_df.select(
        ascii_lower("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & (col("domain") != "")
        & col("prefix").isNotNull()
    )
    rules_df, metrics = materialize_with_metrics(
        rules_df,
        faulty=count_if(~is_valid.eqNullSafe(True)),
        labels=F.max(size(split("domain", r"\."))),
    )
    if metrics["faulty"]:
        raise ValueError(
            f"{metrics['faulty']} rules lack a host, a path or the verdict {ALLOW} or {BLOCK}"
        )
    prefix_lengths = LookupTable(
        rules_df.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    verdicts = LookupTable(
        rules_df.groupBy("domain", "prefix").agg(F.max("verdict").alias("verdict"))
    )

    distinct_urls = (
        pages.select("url")
        .distinct()
        .repartition(get_parallelism(spark), xxhash64("url"))
    )
    urls = materialize(
        distinct_urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    )
    domains = urls.select(
        "url",
        "path",
        explode(_host_suffixes("host", metrics["labels"] or 0)).alias("domain"),
    )
    candidates = prefix_lengths.join(domains, ["domain"], spread_by="url").withColumn(
        "length", explode("lengths")
    )
    prefixes = candidates.where(col("length") <= length("path")).withColumn(
        "prefix", left("path", "length")
    )
    matches = verdicts.join(prefixes, ["domain", "prefix"], spread_by="url")
    rule = concat("domain", "prefix")
    best = F.max(
        struct(length(rule), length("domain"), rule.alias("rule"), "verdict")
    ).alias("best")
    best_matches = (
        matches.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")
    )
    return urls.join(best_matches.hint("merge"), "url", "left")


def _host_suffixes(host: str, max_labels: int) -> Column:
    """Return the host's domain suffixes of up to ``max_labels`` labels, shortest first."""

    def build_suffixes(labels: Column) -> Column:
        counts = indices(1, least(size(labels), lit(max_labels)) + 1)
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    return let(split(host, r"\."), build_suffixes)


def _join_url_results(pages: DataFrame, url_results: DataFrame) -> DataFrame:
    result_cols = url_results.drop("url").columns
    distribution_key = col("page_id" if "page_id" in pages.columns else "url").alias(
        "id"
    )
    rows = pages.drop(*result_cols).select(
        "url", distribution_key, struct("*").alias("row")
    )
    return (
        LookupTable(url_results)
        .join(rows, ["url"], "left")
        .select("row.*", *result_cols)
    )
