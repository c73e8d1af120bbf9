"""Group flagged buckets into episodes and incidents, and identify outages and top contributing devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
)

from lanetally.functions.clock import SLOTS_PER_DAY, time_to_slot, slot_to_time
from lanetally.functions.labels import MISSING_NAME, fill_missing_name
from lanetally.operators.components import connected_components
from lanetally.operators.features import count_or_zero
from lanetally.operators.intervals import with_run_start
from lanetally.operators.lookup import LookupTable
from lanetally.operators.numbering import with_row_number
from lanetally.operators.series import explode_range
from lanetally.runtime import materialize


def find_episodes(flagged: DataFrame) -> DataFrame:
    """Return one row per run of consecutive flagged buckets in a series, with its slot range and summary metrics."""
    run_id = col("slot") - row_number().over(
        Window.partitionBy("series").orderBy("slot")
    )
    grouped = flagged.withColumn("run", run_id).groupBy("series", "run")
    return grouped.agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        count("*").alias("buckets"),
        F.sum("total_count").alias("total_count"),
        F.max("residual").alias("peak_residual"),
    ).drop("run")


def find_outages(buckets: DataFrame, min_buckets: int) -> DataFrame:
    """Return the gaps of at least ``min_buckets`` missing buckets between two buckets of a series."""
    gap_start = lag("slot").over(Window.partitionBy("series").orderBy("slot")) + 1
    gaps = buckets.select(
        "series",
        slot_to_time(gap_start).alias("outage_start"),
        slot_to_time("slot").alias("outage_end"),
        (col("slot") - gap_start).alias("buckets"),
    )
    return gaps.where(col("buckets") >= min_buckets)


def group_incidents(flagged: DataFrame, counts: DataFrame, group_by: str) -> DataFrame:
    """Assign each flagged bucket to an incident, identified by its earliest bucket, and add the incident's size.

    Buckets at most one slot apart belong to the same incident if their series are the same or share a device.
    To avoid a pairwise join of series, each device's episodes are merged into runs, and each episode is linked to
    one representative of its run. This gives the same connected components with one edge per episode and device.
    """
    episodes = find_episodes(flagged).select(
        "series", "first_slot", "last_slot", "buckets"
    )
    nodes = materialize(episodes.withColumn("node", monotonically_increasing_id()))
    devices = (
        counts.where(col("device_id") != MISSING_NAME)
        .select(col(group_by).alias("series"), "device_id")
        .distinct()
    )

    device_episodes = nodes.join(devices, "series")
    intervals = device_episodes.groupBy("device_id", "first_slot").agg(
        F.max("last_slot").alias("last_slot"), F.min("node").alias("node")
    )
    representatives = with_run_start(
        intervals, "device_id", "first_slot", "last_slot", pause=2
    ).select(
        "device_id",
        "first_slot",
        F.min("node").over(Window.partitionBy("device_id", "run_start")).alias("b"),
    )
    edges = device_episodes.join(representatives, ["device_id", "first_slot"]).select(
        col("node").alias("a"), "b"
    )

    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    incidents = labelled.groupBy("component").agg(
        F.min(struct("first_slot", "series")).alias("earliest"),
        F.sum("buckets").alias("incident_buckets"),
    )
    return explode_range(
        labelled.join(incidents, "component"),
        "slot",
        col("first_slot"),
        col("last_slot"),
    ).select(
        "series",
        "slot",
        slot_to_time("earliest.first_slot").alias("incident_start"),
        col("earliest.series").alias("incident_series"),
        "incident_buckets",
    )


def find_top_contributors(
    scored: DataFrame, counts: DataFrame, group_by: str, top_n: int
) -> DataFrame:
    """For each flagged bucket, return the ``top_n`` devices that deviate most from their mean at that time of day.

    ``scored`` must contain all buckets of the series, including gaps. A device absent from a bucket deviates
    by its full mean. This needs no cross join of devices and buckets: with devices ranked by mean, the top
    absent ones are within the first ``top_n`` plus the number of devices present.
    """
    phase_keys = ["series", "phase"]
    phase = pmod("slot", lit(SLOTS_PER_DAY))
    buckets = scored.withColumn("phase", phase).withColumn(
        "days", count("*").over(Window.partitionBy(*phase_keys))
    )
    flagged = materialize(buckets.where("flagged").select(*phase_keys, "slot", "days"))

    readings = counts.withColumns(
        {"series": col(group_by), "slot": time_to_slot("start_time")}
    ).withColumn("phase", phase)
    flagged_phases = LookupTable(flagged.drop("slot").distinct())
    device_counts = materialize(
        flagged_phases.join(readings, phase_keys)
        .groupBy(
            *phase_keys,
            "days",
            "slot",
            fill_missing_name("device_id").alias("device_id"),
        )
        .agg(F.sum(count_or_zero()).alias("device_count"))
    )
    expected_count = (F.sum("device_count") / F.max("days")).alias("expected_count")
    means = device_counts.groupBy(*phase_keys, "device_id").agg(expected_count)
    means = with_row_number(
        means, phase_keys, [F.round(F.abs("expected_count"), 6).desc(), "device_id"]
    )

    present = device_counts.join(flagged, ["series", "slot"], "left_semi")
    rank_limits = (
        present.select(*phase_keys, "slot", lit(1).alias("depth"))
        .unionByName(flagged.select(*phase_keys, "slot", lit(top_n).alias("depth")))
        .groupBy(*phase_keys, "slot")
        .agg(F.sum("depth").alias("depth"))
    )
    top_by_mean = explode_range(rank_limits, "position", lit(1), col("depth")).join(
        means, [*phase_keys, "position"]
    )
    candidates = (
        present.join(means, [*phase_keys, "device_id"])
        .unionByName(
            top_by_mean.withColumn("device_count", lit(0)), allowMissingColumns=True
        )
        .groupBy("series", "slot", "device_id")
        .agg(
            F.sum("device_count").alias("device_count"),
            F.max("expected_count").alias("expected_count"),
        )
    )
    deviation = F.round(F.abs(col("device_count") - col("expected_count")), 6)
    rank = row_number().over(
        Window.partitionBy("series", "slot").orderBy(deviation.desc(), "device_id")
    )
    return candidates.withColumn("device_rank", rank).where(col("device_rank") <= top_n)
