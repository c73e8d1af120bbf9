"""Jobs that run each operator on the tables in a data directory with production settings and return a compact result.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), as ``NAME.parquet``.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    crc32,
    length,
    lit,
    sha2,
)

from lanetally.llm import chat, quality_rules
from lanetally.llm.conversation_repair import repair_conversations
from lanetally.llm.decontamination import WINDOW_WORDS, find_contamination
from lanetally.llm.html_extraction import extract_main_text
from lanetally.llm.jaccard_join import RECALL, THRESHOLD, compute_jaccard_classes
from lanetally.llm.language import LanguageProfiles
from lanetally.llm.license_templates import BASE_TEMPLATES
from lanetally.llm.licenses import LicenseIndex, format_match_labels
from lanetally.llm.manifest import Manifest
from lanetally.llm.mixing import Mixer
from lanetally.llm.packing import pack_sequences, explode_pieces
from lanetally.llm.quality_classifier import QualityClassifier
from lanetally.llm.tiers import Tiers
from lanetally.llm.token_ids import TokenEncoder
from lanetally.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from lanetally.runtime import create_small_df
from lanetally.sources.store import Warehouse

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One fifth of the documents are ``held_out`` from training for evaluation."""
    scored = trained_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "key_passage",
    )


def trained_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~_is_in_fold(0, 5))
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base rules and if the standard policy keeps it."""
    evaluated = quality_rules.apply_policy(
        quality_rules.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = (quality_rules.BASE_POLICY.violations() != 0).alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those whose outcome depends on that rule alone."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(read_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Plan a corpus-sized data mix, returning each document's words ``taken`` and its source's size and ``target``."""
    mixer = Mixer(read_table(spark, data_dir, "documents"))
    targets = weighted_targets(mixer)
    rows = [
        (source, size, targets[source]) for source, size in mixer.source_sizes.items()
    ]
    sources = broadcast(
        create_small_df(spark, rows, "source string, source_size long, target double")
    )
    plan = mixer.plan(targets, seed=seed).join(
        sources, col("sources")[0].eqNullSafe(col("source"))
    )
    copies = F.size("drawn_for").alias("copies")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", copies
    )


def weighted_targets(mixer: Mixer) -> dict[str | None, float]:
    return mixer.targets(dict(zip(mixer.source_sizes, cycle(SOURCE_WEIGHTS))))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Count each document's words that overlap a benchmark item, with a digest of the items and the spans to remove."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        documents.select("doc_id", "text"), benchmark, window_words=window_words
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it declares, and report the word positions of the three base notices."""
    documents = read_table(spark, data_dir, "documents")
    base_matches = F.filter(
        "matches", lambda match: match.template < len(BASE_TEMPLATES)
    )
    return (
        LicenseIndex.fit(documents)
        .scan(documents)
        .select(
            "doc_id",
            "n_words",
            F.size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches.word).alias("first_word"),
            array_max(base_matches.word).alias("last_word"),
            format_match_labels(base_matches).alias("base_labels"),
            "labels",
            "score",
        )
    )


def training_windows(
    spark: SparkSession, data_dir: str, *, budget: int = chat.TOKEN_BUDGET
) -> DataFrame:
    """Format all conversations as windows within a token budget, each with its loss mask."""
    return chat.build_chat_windows(
        read_table(spark, data_dir, "conversations"), budget=budget
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = LanguageProfiles.fit(documents.where(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to similarity to rule-matched URLs."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_rejected"
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    classes = compute_jaccard_classes(
        read_table(spark, data_dir, "documents"), threshold=threshold, recall=recall
    )
    return classes.select("doc_id", "class_id", "n_links")


def dataset_manifest(
    spark: SparkSession, data_dir: str, *, manifest_dir: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest to a new directory, and return each language's subroot and the root."""
    manifest = Manifest.build(
        read_table(spark, data_dir, "documents"), Warehouse(spark, manifest_dir).folder
    )
    return manifest.shards.select(
        col("shard").alias("lang"), "subroot", lit(manifest.root).alias("root")
    )


def verified_documents(
    spark: SparkSession, data_dir: str, *, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against a manifest (default: ``<data_dir>/manifest``)."""
    return Manifest(spark, manifest_dir or f"{data_dir}/manifest").verify(
        read_table(spark, data_dir, "documents")
    )


def manifest_differences(
    spark: SparkSession, data_dir: str, *, manifest_dir: str | None = None
) -> DataFrame:
    """List documents that are missing, extra or changed relative to a manifest (default: ``<data_dir>/manifest``)."""
    manifest = Manifest(spark, manifest_dir or f"{data_dir}/manifest")
    return manifest.differences(read_table(spark, data_dir, "documents"))


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    sizes: tuple[int, ...] = Tiers.sizes,
    devices: int = Tiers.devices,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of the given sizes, balancing steps across ``devices``."""
    documents = read_table(spark, data_dir, "documents")
    return pack_sequences(
        documents, TokenEncoder(tokenizer), Tiers(tuple(sizes), devices)
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return explode_pieces(training_sequences(spark, data_dir, tokenizer=tokenizer))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's role order, and report the violations found, the edits applied and their cost."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
