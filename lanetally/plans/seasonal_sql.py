"""DuckDB reference queries for the seasonal jobs."""

from lanetally.plans.shared_sql import (
    BEFORE_CUTOFF,
    FENCE_EXPR,
    TOTAL_COUNT_EXPR,
    featured_cte,
    time_bucket_sql,
    regular_series_cte,
    seasonal_cte,
)


def pre_cutoff_pattern_cte(group_col: str) -> str:
    """Build the ``pattern`` CTE: each group's time-of-day mean and outlier fence, fitted on rows before the cutoff."""
    return f"""pattern AS (
    WITH {regular_series_cte(group_col, BEFORE_CUTOFF)}, {seasonal_cte()}
    SELECT grp, bucket_start::TIME AS clock, min(expected_count) AS expected_count, min(fence) AS fence
    FROM seasonal GROUP BY ALL)"""


def _refit_cte(number: int) -> str:
    return f"""means{number} AS (
    SELECT grp, bucket_start, total_count, coalesce(avg(total_count) FILTER (NOT flagged)
           OVER (PARTITION BY grp, bucket_start::TIME), mean_count) AS mean_count
    FROM pass{number - 1}),
pass{number} AS (
    SELECT *, {FENCE_EXPR} AS fence, residual > fence + 1e-9 AS flagged
    FROM (SELECT *, abs(total_count - mean_count) AS residual FROM means{number}))"""


DIRECTION_PATTERNS = f"""WITH {regular_series_cte("direction")}, {seasonal_cte()}
SELECT grp AS direction, ((pos - 1) % 96)::INT AS phase, min(min(bucket_start)) OVER (PARTITION BY grp) AS first_bucket,
       count(*) AS buckets, avg(total_count) AS mean_count, min(fence) AS fence
FROM seasonal GROUP BY grp, phase"""

POST_CUTOFF_LABELS = f"""WITH {pre_cutoff_pattern_cte("direction")}, {featured_cte()},
later AS (
    SELECT id, direction AS grp, {time_bucket_sql("start_time")}::TIME AS clock,
           sum(coalesce(vehicle_count, 0)) OVER (PARTITION BY direction, {time_bucket_sql("start_time")}) AS total_count
    FROM featured WHERE NOT {BEFORE_CUTOFF}),
judged AS (
    SELECT *, coalesce(abs(total_count - expected_count) > fence + 1e-9, false) AS flagged
    FROM later LEFT JOIN pattern USING (grp, clock))
SELECT id, grp AS direction, fence IS NOT NULL AS has_model, flagged::DOUBLE AS anomaly_score, flagged::INT AS label
FROM judged"""

ROBUST_PATTERNS = f"""WITH {regular_series_cte("direction")},
pass0 AS (SELECT *, NULL::DOUBLE AS mean_count, false AS flagged FROM regular),
{", ".join(map(_refit_cte, range(1, 6)))}
SELECT grp AS direction, (hour(bucket_start) * 60 + minute(bucket_start))::INT AS minute_of_day,
       min(mean_count) AS mean_count, min(fence) AS fence, count(*) FILTER (flagged) AS flagged_buckets
FROM pass5 GROUP BY ALL"""

CATEGORY_BUCKET_SCORES = f"""WITH {regular_series_cte("category")}, {seasonal_cte()}
SELECT grp AS category, bucket_start, total_count, stored_rows, expected_count, residual, fence, flagged
FROM seasonal"""

WEEKLY_ANOMALIES = f"""WITH {regular_series_cte("category")}, {seasonal_cte(672)}
SELECT grp AS category, bucket_start, total_count, expected_count, fence FROM seasonal WHERE flagged"""

HOURLY_DEVICE_ANOMALIES = f"""WITH {regular_series_cte("device_id", minutes=60)}, {seasonal_cte(24)}
SELECT grp AS device_id, bucket_start, total_count, expected_count, fence,
       if(total_count > expected_count, 'high', 'low') AS side
FROM seasonal WHERE flagged"""

EPISODES = f"""WITH {regular_series_cte("direction")}, {seasonal_cte()},
runs AS (SELECT *, count(*) FILTER (NOT flagged) OVER (PARTITION BY grp ORDER BY pos) AS run FROM seasonal)
SELECT grp AS direction, min(bucket_start) AS episode_start, max(bucket_start) + INTERVAL 15 MINUTES AS episode_end,
       count(*) AS buckets, sum(total_count)::BIGINT AS total_count, max(residual) AS peak_residual
FROM runs WHERE flagged GROUP BY grp, run"""

FLAGGED_DIRECTION_BUCKETS = f"""WITH {regular_series_cte("direction")}, {seasonal_cte()}
SELECT grp AS direction, bucket_start FROM seasonal WHERE flagged"""

MOST_DEVIATING_DEVICES = f"""WITH {regular_series_cte("category")}, {seasonal_cte()},
sums AS (
    SELECT category AS grp, {time_bucket_sql("start_time")} AS bucket_start, coalesce(device_id, 'None') AS device_id,
           {TOTAL_COUNT_EXPR} AS device_count
    FROM traffic_counts GROUP BY ALL),
usual AS (SELECT grp, bucket_start::TIME AS clock, device_id, sum(device_count) AS all_days FROM sums GROUP BY ALL),
alarms AS (
    SELECT grp, bucket_start, bucket_start::TIME AS clock, count(*) OVER (PARTITION BY grp, clock) AS days
    FROM seasonal QUALIFY flagged),
candidates AS (
    SELECT grp, bucket_start, device_id, coalesce(device_count, 0) AS device_count, all_days / days AS expected_count
    FROM alarms JOIN usual USING (grp, clock) LEFT JOIN sums USING (grp, bucket_start, device_id))
SELECT grp AS category, bucket_start,
       row_number() OVER (PARTITION BY grp, bucket_start
                          ORDER BY round(abs(device_count - expected_count), 6) DESC, device_id)::INT AS device_rank,
       device_id, device_count, expected_count
FROM candidates QUALIFY device_rank <= 3"""

OUTAGES = f"""WITH active AS (
    SELECT DISTINCT device_id, {time_bucket_sql("start_time")} AS bucket_start
    FROM traffic_counts WHERE device_id IS NOT NULL AND start_time IS NOT NULL AND vehicle_count > 0)
SELECT device_id, bucket_start + INTERVAL 15 MINUTES AS outage_start,
       lead(bucket_start) OVER (PARTITION BY device_id ORDER BY bucket_start) AS outage_end,
       date_diff('minute', outage_start, outage_end) // 15 AS buckets
FROM active QUALIFY buckets >= 8"""
