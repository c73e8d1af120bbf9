"""Build a training mix from raw documents: filter by quality, remove near-duplicates, decontaminate, then mix.

Each stage takes the previous stage's output and the data directory that holds any auxiliary tables. All stages except
the last preserve the input columns, regardless of their names. No stage truncates long texts, and empty input
produces empty output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lanetally.llm.decontamination import find_contamination
from lanetally.llm.jaccard_join import drop_near_duplicates, compute_jaccard_classes
from lanetally.llm.jobs import read_table, trained_classifier, weighted_targets
from lanetally.llm.mixing import Mixer
from lanetally.llm.quality_rules import apply_policy, evaluate_rules
from lanetally.runtime import get_checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null texts and texts with no words.

    The classifier is trained on the labels in ``sf_dir``. Rows are scored independently, so duplicate rows are either
    all kept or all dropped.
    """
    return _filter_by_verdict(
        docs, trained_classifier(spark, sf_dir).score, col("predicted") == 1
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the standard policy, including null and very short texts.

    Duplicate rows are either all kept or all dropped.
    """
    return _filter_by_verdict(
        docs, lambda texts: apply_policy(evaluate_rules(texts)), col("kept")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near-duplicates.

    Null and blank texts form one cluster. Duplicate rows are kept once, and rows with a null id pass through without
    being compared.
    """
    return drop_near_duplicates(docs, compute_jaccard_classes(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Removing only the matching span could still leak its answer.

    Null and empty texts are kept. Rows are checked independently, so duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_by_verdict(
        docs, lambda texts: find_contamination(texts, benchmark), ~col("contaminated")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample ``docs`` by source weight, targeting the same total word count. Return one row per sampled copy.

    Adds ``epoch`` and ``drawn_for`` (the source the copy was sampled for), overwriting columns with those names. A null
    source is treated as a separate source, texts with no words are never sampled, and duplicate rows count separately.
    """
    mixer = Mixer(docs)
    return mixer.mix(weighted_targets(mixer))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_rule_abiding),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is written to Parquet under the stage name and read back, which limits recomputation after a
    failure to one stage. ``output_dir`` must be a new directory; by default, outputs are written under the session's
    shared checkpoint directory.
    """
    base_dir = output_dir or f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = read_table(spark, base_dir, name)
    return docs


def _filter_by_verdict(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns added by ``score_fn``. Input columns are nested in a struct so it cannot overwrite them."""
    return (
        score_fn(docs.select("text", struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )
