"""A quality classifier that learns passage-level attention from document-level labels."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, pmod, xxhash64

from lanetally.llm import attention
from lanetally.llm.columns import with_struct_fields
from lanetally.llm.passages import (
    NUM_FEATURES,
    NUM_STYLE_FEATURES,
    extract_passage_features,
)
from lanetally.llm.words import (
    SHARD_BYTES,
    sizes_to_offsets,
    build_struct_array,
    runs,
    shard_udf,
)
from lanetally.models.weights import Weights, run_adam, flatten
from lanetally.runtime import materialize

log = logging.getLogger(__name__)

KEEP_THRESHOLD = 0.3
LEARNING_RATE = 0.07
WEIGHT_DECAY = 1e-4
# Target number of labelled documents per training task.
DOCUMENTS_PER_TASK = 1_500

# Prevents standardisation from amplifying features with near-zero variance in the sample.
_MIN_FEATURE_SCALE = 0.05

# Computes an additive statistic for a batch of bags from their passage features, sizes and labels.
BatchStatisticFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityClassifier:
    """Attention-based multiple-instance learning: a document is a bag of passages with one label."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 8_000,
        steps: int = 50,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the ``text`` of the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Samples up to ``max_documents`` from the labels by a seeded hash, keeping all passages of each document. The
        sample stays on the executors, which aggregate the gradient for each of the ``steps``. Duplicate ids are
        reduced to one text and their mean label. Texts without words are ignored; with no training data, the model
        scores every text 0.5.
        """
        bags = _sample_training_bags(documents, labels, max_documents, seed)
        initial_weights = attention.init_weights(
            NUM_FEATURES, np.random.default_rng(seed)
        )
        moments = _sum_over_bags(bags, _compute_moments)
        if not moments.any():
            return cls(initial_weights)
        n_documents, n_passages, centre, mean_sq = (
            moments[0],
            moments[1],
            *moments[2:].reshape(2, -1) / moments[1],
        )
        scale = np.ones(NUM_FEATURES)
        scale[:NUM_STYLE_FEATURES] = (
            np.sqrt(np.maximum(mean_sq - centre**2, 0))[:NUM_STYLE_FEATURES]
            + _MIN_FEATURE_SCALE
        )
        log.info("learning from %d passages of %d documents", n_passages, n_documents)

        def compute_gradient(weights: Weights, _: int) -> np.ndarray:
            gradient_sum = _sum_over_bags(
                bags, partial(_compute_gradient_sum, weights, centre, scale)
            )
            return gradient_sum / n_documents + WEIGHT_DECAY * flatten(weights, weights)

        weights = run_adam(initial_weights, compute_gradient, steps, LEARNING_RATE)
        encoder = weights["encoder"] / scale[:, None]
        unscaled = weights | {
            "encoder": encoder,
            "encoder_bias": weights["encoder_bias"] - centre @ encoder,
        }
        return cls(
            {name: tensor.astype(np.float32) for name, tensor in unscaled.items()}
        )

    def score(
        self, documents: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Score each row's ``text`` using all of its passages, without a shuffle.

        Adds or replaces ``score`` (the probability of good quality), ``predicted`` (1 at or above ``threshold``),
        ``n_passages`` and ``key_passage`` (the zero-based index of the first passage with the highest attention).
        A null text or one without words has no passages and scores 0. A very long text needs up to 14 times its
        size in task memory.
        """
        score_udf = shard_udf(
            partial(_score_shard, self.weights),
            "score double, n_passages long, key_passage long",
        )
        scored = with_struct_fields(documents, score_udf("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_bags(
    documents: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Return each sampled document's ``quality`` and ``bag``. Partitioning and order depend only on the sample."""
    sample_key = xxhash64("doc_id", lit(seed))
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    sampled_labels = materialize(valid_labels.orderBy(sample_key).limit(max_documents))
    n_tasks = sampled_labels.count() // DOCUMENTS_PER_TASK + 1
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    task_id = pmod(sample_key, lit(n_tasks)).cast("int")
    bag = shard_udf(_build_training_bags, "binary")("text")
    bags = examples.select(task_id, sample_key, "quality", bag).toDF(
        "task", "draw", "quality", "bag"
    )
    deduped = (
        bags.repartitionById(n_tasks, "task")
        .groupBy("task", "draw", "quality")
        .agg(F.max("bag").alias("bag"))
    )
    return materialize(
        deduped.where(length("bag") > 0).sortWithinPartitions("task", "draw")
    )


def _sum_over_bags(bags: DataFrame, statistic_fn: BatchStatisticFn) -> np.ndarray:
    """Sum ``statistic_fn`` over all bags in chunks of about a megabyte, collecting one vector per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            lengths = pc.binary_length(batch["bag"]).to_numpy()
            labels = batch["quality"].to_numpy()
            for start, stop in runs(lengths, SHARD_BYTES):
                passages = np.frombuffer(
                    b"".join(batch["bag"][start:stop].to_pylist()), np.float16
                )
                sizes = lengths[start:stop] // (NUM_FEATURES * passages.itemsize)
                total = total + statistic_fn(
                    passages.reshape(-1, NUM_FEATURES).astype(float),
                    sizes,
                    labels[start:stop],
                )
        yield pa.record_batch({"total": [total.tobytes()]})

    return sum(
        (
            np.frombuffer(total)
            for (total,) in bags.mapInArrow(sum_partition, "total binary").collect()
        ),
        np.zeros(1),
    )


def _compute_moments(
    passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            [len(labels), sizes.sum()],
            passages.sum(axis=0),
            np.square(passages).sum(axis=0),
        ]
    )


def _compute_gradient_sum(
    weights: Weights,
    centre: np.ndarray,
    scale: np.ndarray,
    passages: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    return len(labels) * flatten(
        attention.compute_gradient(weights, (passages - centre) / scale, sizes, labels),
        weights,
    )


def _build_training_bags(shard: pa.Array) -> pa.Array:
    features, sizes = extract_passage_features(shard)
    bags = np.split(features.astype(np.float16), np.cumsum(sizes)[:-1])
    return pa.array([bag.tobytes() for bag in bags], pa.binary())


def _score_shard(weights: Weights, shard: pa.Array) -> pa.Array:
    features, sizes = extract_passage_features(shard)
    scores = np.zeros(len(sizes))
    key_passages = np.zeros(len(sizes), np.int64)
    non_empty = sizes > 0
    if non_empty.any():
        output = attention.forward(weights, features, sizes[non_empty])
        starts = sizes_to_offsets(sizes[non_empty])[:-1]
        max_attention = np.repeat(
            np.maximum.reduceat(output.attention, starts), sizes[non_empty]
        )
        max_idx = np.flatnonzero(output.attention == max_attention)
        scores[non_empty], key_passages[non_empty] = (
            output.probability,
            max_idx[np.searchsorted(max_idx, starts)] - starts,
        )
    return build_struct_array(
        score=scores,
        n_passages=sizes,
        key_passage=pa.array(key_passages, mask=~non_empty),
    )
