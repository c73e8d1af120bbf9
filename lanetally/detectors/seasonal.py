"""Seasonal detector: flags buckets that deviate from their series' mean for the same phase of the period.

The threshold is Tukey's outer fence on the series' absolute residuals. Gaps count as zero-traffic buckets, but
fitting never materializes them: all gaps in a phase have the same residual and are represented by one weighted row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    floor,
    get,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from lanetally.detectors.base import TOLERANCE, Detection
from lanetally.functions.clock import SLOTS_PER_DAY, STEP_MINUTES, time_to_slot
from lanetally.operators.series import bucket_totals, fill_gaps
from lanetally.sources.store import StoredTable

FENCE_FACTOR = 3


@dataclass(frozen=True, eq=False)
class SeasonalModel:
    """The fitted seasonal profiles of all series.

    ``profile`` has one row per ``series`` and ``phase`` (steps since the series' ``first_slot``, modulo the
    period), with the phase's ``buckets``, ``mean_count`` and ``flagged_buckets`` and the series' ``fence``.
    It grows with the number of series, so it stays distributed and is never collected or broadcast.
    """

    profile: DataFrame
    step_minutes: int = STEP_MINUTES
    period: int = SLOTS_PER_DAY

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        group_by: str,
        step_minutes: int = STEP_MINUTES,
        period: int = SLOTS_PER_DAY,
        passes: int = 1,
    ) -> SeasonalModel:
        """Fit one profile per group. Each extra pass excludes the previous pass's flagged buckets from the means."""
        return cls.fit_buckets(
            bucket_totals(df, group_by, step_minutes), step_minutes, period, passes
        )

    @classmethod
    def fit_buckets(
        cls,
        buckets: DataFrame,
        step_minutes: int = STEP_MINUTES,
        period: int = SLOTS_PER_DAY,
        passes: int = 1,
    ) -> SeasonalModel:
        """Like ``fit``, but for pre-aggregated bucket totals. All passes share a single shuffle by series."""
        if period < 1 or passes < 1:
            raise ValueError("the period and the number of passes must be positive")
        samples = _build_weighted_samples(buckets, period).withColumns(
            {"mean_count": lit(None).cast("double"), "flagged": lit(False)}
        )
        for _ in range(passes):
            samples = _refit(samples)
        profile = samples.groupBy("series", "phase").agg(
            first("first_slot").alias("first_slot"),
            F.sum("weight").alias("buckets"),
            first("mean_count").alias("mean_count"),
            first("fence").alias("fence"),
            F.sum(when(col("flagged"), col("weight")).otherwise(0)).alias(
                "flagged_buckets"
            ),
        )
        return cls(profile, step_minutes, period)

    def score_buckets(self, buckets: DataFrame) -> DataFrame:
        """Keep the buckets that have a fitted mean; add ``expected_count``, ``residual``, ``fence``, ``flagged``."""
        profiles = self.profile.groupBy("series").agg(
            first("first_slot").alias("first_slot"),
            first("fence").alias("fence"),
            sort_array(collect_list(struct("phase", "mean_count")))["mean_count"].alias(
                "means"
            ),
        )
        joined = buckets.join(profiles.hint("merge"), "series")
        return _score_residuals(
            joined.withColumn("expected_count", get("means", _phase(self.period))),
            buckets.columns,
        )

    def score_series(self, series: DataFrame) -> DataFrame:
        """Like ``score_buckets``, but for gap-free series.

        One outlier timestamp can make such a series too long for a single task, so the join key includes the slot's
        offset within the period.
        """
        period_offset = pmod(col("first_slot") + col("phase"), lit(self.period)).alias(
            "place"
        )
        profiles = self.profile.select(
            "series", period_offset, col("mean_count").alias("expected_count"), "fence"
        )
        keyed_df = series.withColumn("place", pmod("slot", lit(self.period)))
        return _score_residuals(
            keyed_df.join(profiles.hint("merge"), ["series", "place"]), series.columns
        )

    def detect(self, df: DataFrame, group_by: str) -> Detection:
        """Assign each row its bucket's result. The score is binary and equals the label."""
        scores = self.score_buckets(bucket_totals(df, group_by, self.step_minutes))
        join_keys = {
            "series": col(group_by),
            "slot": time_to_slot("start_time", self.step_minutes),
        }
        return Detection(
            df,
            scores.withColumn("anomaly_score", col("flagged").cast("double")),
            join_keys,
        )

    def save(self, table: StoredTable) -> None:
        table.replace(
            self.profile, {"step_minutes": self.step_minutes, "period": self.period}
        )

    @classmethod
    def load(cls, table: StoredTable) -> SeasonalModel:
        return cls(table.read(), table.marks["step_minutes"], table.marks["period"])


def fit_and_score(
    buckets: DataFrame, step_minutes: int = STEP_MINUTES, period: int = SLOTS_PER_DAY
) -> DataFrame:
    """Fit on ``buckets`` and score them with gaps filled, so that complete outages are also detected."""
    return SeasonalModel.fit_buckets(buckets, step_minutes, period).score_series(
        fill_gaps(buckets)
    )


def _score_residuals(buckets: DataFrame, columns: list[str]) -> DataFrame:
    return (
        buckets.where(col("expected_count").isNotNull())
        .withColumn("residual", F.abs(col("total_count") - col("expected_count")))
        .select(
            *columns,
            "expected_count",
            "residual",
            "fence",
            _exceeds_fence().alias("flagged"),
        )
    )


def _phase(period: int) -> Column:
    return pmod(col("slot") - col("first_slot"), lit(period)).cast("int")


def _exceeds_fence() -> Column:
    return col("residual") > col("fence") + TOLERANCE


def _build_weighted_samples(buckets: DataFrame, period: int) -> DataFrame:
    """Return the distinct totals (``value``) and their frequencies (``weight``) for each series and phase.

    The first bucket of a series emits a zero-valued row for each phase, weighted as if every slot were a gap. Each
    observed bucket then emits its total with weight 1 and a zero with weight -1 to cancel one gap. This counts gaps
    without materializing or joining them.
    """
    series_window = Window.partitionBy("series")
    with_bounds = buckets.withColumns(
        {
            "first_slot": F.min("slot").over(series_window),
            "last_slot": F.max("slot").over(series_window),
        }
    )
    last_step = col("last_slot") - col("first_slot")
    phase_pair = array_repeat(_phase(period), 2)
    all_phases = sequence(lit(0), least(last_step, lit(period - 1)).cast("int"))
    phases = when(
        col("slot") == col("first_slot"), concat(phase_pair, all_phases)
    ).otherwise(phase_pair)

    pos = col("entry")
    value = when(pos == 0, col("total_count")).otherwise(0.0)
    weight = (
        when(pos == 0, 1)
        .when(pos == 1, -1)
        .otherwise(floor((last_step - col("phase")) / period) + 1)
    )
    return (
        with_bounds.select("*", posexplode(phases).alias("entry", "phase"))
        .groupBy("series", "phase", "first_slot", value.alias("value"))
        .agg(F.sum(weight).alias("weight"))
    )


def _refit(samples: DataFrame) -> DataFrame:
    """Recompute the phase means from unflagged samples, then update the fence and the flags."""
    phase_window = Window.partitionBy("series", "phase")
    inlier_weight = when(~col("flagged"), col("weight"))
    mean = try_divide(
        F.sum(inlier_weight * col("value")).over(phase_window),
        F.sum(inlier_weight).over(phase_window),
    )
    quartiles = percentile("residual", [0.25, 0.75], col("weight")).over(
        Window.partitionBy("series")
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    return (
        samples.withColumn("mean_count", coalesce(mean, "mean_count"))
        .withColumn("residual", F.abs(col("value") - col("mean_count")))
        .withColumn("quartiles", quartiles)
        .withColumn("fence", q3 + FENCE_FACTOR * (q3 - q1))
        .withColumn("flagged", _exceeds_fence())
    )
