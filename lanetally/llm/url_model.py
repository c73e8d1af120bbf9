"""Classify URLs with two character-level language models, one for accepted and one for rejected URLs.

Both are variable-order Markov models with Witten-Bell interpolation: a longer context is weighted by how frequent and
predictable it is, and the remaining probability mass goes to shorter contexts. The n-gram counts grow with the corpus,
so they are never collected to the driver; scoring uses joins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    try_divide,
    when,
    xxhash64,
)

from lanetally.llm.columns import null_to_empty, url_host
from lanetally.operators.lookup import LookupTable
from lanetally.runtime import materialize, get_parallelism

CONTEXT_CHARS = 4
# One in this many addresses is held out from the counts for calibration.
CALIBRATION_FOLDS = 5

_CLASS_LABELS = ("accepted", "rejected")
# Printable ASCII, a space for any other character, and the newline that pads an address.
_ALPHABET_SIZE = 96
# Log-likelihoods are summed in fixed point so that summation order cannot change a verdict.
_UNITS_PER_NAT = 1_000_000
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlModel:
    """Counts of each character ``gram`` in ``accepted`` and ``rejected`` URLs, plus calibration parameters."""

    counts: DataFrame
    context_chars: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, examples: DataFrame, context_chars: int = CONTEXT_CHARS) -> UrlModel:
        """Train on all distinct addresses of ``url`` whose ``rejected`` label is not null.

        A fixed fraction is held out to calibrate probabilities by Platt scaling (Platt, 1999), fitted on a histogram
        of their log ratios. With no examples, every URL gets a probability of 0.5.
        """
        labelled = examples.select(
            extract_address("url").alias("address"), "rejected"
        ).dropna(subset="rejected")
        labelled = materialize(_repartition_addresses(labelled.distinct()))
        is_held_out = pmod(xxhash64("address"), lit(CALIBRATION_FOLDS)) == 0
        class_counts = count_if(~col("rejected")).alias("accepted"), count_if(
            "rejected"
        ).alias("rejected")
        counts = (
            _explode_ngrams(labelled.where(~is_held_out), context_chars)
            .groupBy("gram")
            .agg(*class_counts)
        )
        model = cls(materialize(counts), context_chars)

        held_out = model._with_ratios(labelled.where(is_held_out))
        histogram = (
            held_out.groupBy(F.round("log_ratio", 2)).agg(*class_counts).collect()
        )
        slope, intercept = _fit_logistic_regression(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return replace(model, slope=slope, intercept=intercept)

    def score(self, urls: DataFrame) -> DataFrame:
        """Return ``log_ratio`` and the probability ``p_rejected`` for each distinct ``address`` of ``url``.

        ``log_ratio`` is the per-character log-likelihood under the rejected model minus that under the accepted model.
        """
        scored = self._with_ratios(
            urls.select(extract_address("url").alias("address")).distinct()
        )
        return scored.withColumn(
            "p_rejected", 1 / (1 + exp(-self.slope * col("log_ratio") - self.intercept))
        )

    def _with_ratios(self, addresses: DataFrame) -> DataFrame:
        with_ids = materialize(
            _repartition_addresses(addresses).withColumn(
                "id", monotonically_increasing_id()
            )
        )
        ngrams = _explode_ngrams(with_ids.select("id", "address"), self.context_chars)
        ratios = LookupTable(self._gram_ratios(ngrams.select("gram")))
        mean_ratio = F.sum("units") / (count("*") * _UNITS_PER_NAT)
        address_ratios = (
            ratios.join(ngrams, ["gram"])
            .groupBy("id")
            .agg(mean_ratio.alias("log_ratio"))
        )
        return with_ids.join(address_ratios, "id").drop("id")

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log ratio of each distinct n-gram's last character, interpolating from the empty context up.

        The alphabet size bounds both the successors of a context and the extensions of an n-gram, so none of these
        windows or joins can have a hot key.
        """
        requested = ngrams.withColumns(
            {label: lit(0) for label in _CLASS_LABELS}
        ).withColumn("wanted", lit(True))
        aggs = [
            *(F.sum(label).alias(label) for label in _CLASS_LABELS),
            F.max("wanted").alias("wanted"),
        ]
        highest_order = (
            self.counts.withColumn("wanted", lit(False))
            .unionByName(requested)
            .groupBy("gram")
            .agg(*aggs)
        )
        suffixes = array(
            *(substr("gram", lit(start + 1)) for start in range(self.context_chars + 1))
        )
        all_orders = (
            highest_order.withColumn("gram", explode(suffixes))
            .groupBy("gram")
            .agg(*aggs)
        )

        context_window = Window.partitionBy(left("gram", length("gram") - 1))
        terms = []
        for label in _CLASS_LABELS:
            n_successors = count_if(col(label) > 0).over(context_window)
            denominator = F.sum(label).over(context_window) + n_successors
            terms.append(
                coalesce(try_divide(label, denominator), lit(0.0)).alias(f"own_{label}")
            )
            terms.append(
                coalesce(try_divide(n_successors, denominator), lit(1.0)).alias(
                    f"escape_{label}"
                )
            )
        terms_df = materialize(
            all_orders.select("gram", "wanted", *terms).where("wanted")
        )

        probs = None
        for order in range(1, self.context_chars + 2):
            order_df = terms_df.where(length("gram") == order).withColumn(
                "shorter", substr("gram", lit(2))
            )
            if probs is None:
                order_df = order_df.withColumns(
                    {label: lit(1 / _ALPHABET_SIZE) for label in _CLASS_LABELS}
                )
            else:
                order_df = order_df.join(
                    probs.withColumnRenamed("gram", "shorter"), "shorter"
                )
            interpolated = (
                (col(f"own_{c}") + col(f"escape_{c}") * col(c)).alias(c)
                for c in _CLASS_LABELS
            )
            probs = order_df.select("gram", *interpolated)
        scaled_log_ratio = F.round(
            log(col("rejected") / col("accepted")) * _UNITS_PER_NAT
        ).cast("long")
        return probs.select("gram", scaled_log_ratio.alias("units"))


def extract_address(url: Column | str) -> Column:
    """Extract the model input from a URL: its host, path, query and fragment.

    Strings without ``://`` are returned unchanged, and null becomes an empty string.
    """
    url = null_to_empty(url)
    after_host = regexp_extract(url, "(?s)://[^/?#]*(.*)", 1)
    return when(url.contains("://"), concat(url_host(url), after_host)).otherwise(url)


def _repartition_addresses(addresses: DataFrame) -> DataFrame:
    """Repartition explicitly: each address explodes into dozens of n-grams, so Spark must not size tasks by input bytes."""
    return addresses.repartition(
        get_parallelism(addresses.sparkSession), xxhash64("address")
    )


def _explode_ngrams(addresses: DataFrame, context_chars: int) -> DataFrame:
    """Replace ``address`` with one ``gram`` row per character and end marker, including the preceding context."""
    padded = concat(
        lit("\n" * context_chars), regexp_replace("address", "[^!-~]", " "), lit("\n")
    )
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{context_chars + 1}}}))"))
    return addresses.withColumn("gram", explode(ngrams)).drop("address")


def _fit_logistic_regression(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A weak prior of (1, 0) stabilises scarce or separable data."""
    design = np.column_stack([ratios, np.ones(len(ratios))])
    prior = np.array([1.0, 0.0])
    l2_penalty = 0.1
    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(0.5 * design @ coef)
        counts = accepted + rejected
        gradient = design.T @ (counts * probs - rejected) + l2_penalty * (coef - prior)
        hessian = (
            design.T * (counts * probs * (1 - probs))
        ) @ design + l2_penalty * np.eye(2)
        coef -= np.linalg.solve(hessian, gradient)
    return float(coef[0]), float(coef[1])
