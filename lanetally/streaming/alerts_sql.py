"""DuckDB reference queries for the expected contents of the alert streams' tables once all rows have arrived."""

from lanetally.plans.seasonal_sql import pre_cutoff_pattern_cte
from lanetally.plans.shared_sql import (
    BASE_ERRORS_CTE,
    BEFORE_CUTOFF,
    READINGS_CTE,
    regular_series_cte,
    seasonal_cte,
)

SEASONAL_ALERTS = f"""WITH {pre_cutoff_pattern_cte("category")}, {regular_series_cte("category", f"NOT {BEFORE_CUTOFF}")}
SELECT r.grp AS category, bucket_start, total_count, expected_count, fence
FROM regular r JOIN pattern p ON p.grp = r.grp AND clock = bucket_start::TIME
WHERE abs(total_count - expected_count) > fence + 1e-9"""

FORECAST_ALERTS = f"""WITH earlier AS (
    WITH {regular_series_cte("category", BEFORE_CUTOFF)}, {BASE_ERRORS_CTE}
    SELECT quantile_cont(anomaly_score, 0.99) AS threshold FROM errors),
{regular_series_cte("category")}, {BASE_ERRORS_CTE}
SELECT grp AS category, bucket_start, total_count, anomaly_score, threshold
FROM errors JOIN earlier ON threshold > 0 AND anomaly_score >= threshold - 1e-9
WHERE bucket_start >= TIMESTAMP '2024-03-25'"""

_GO_LIVE_TIMESTAMP = "TIMESTAMP '2024-04-04'"

ALERTS_ON_FEEDS = f"""WITH {READINGS_CTE},
pattern AS (
    WITH {regular_series_cte("category", f"received_at < {_GO_LIVE_TIMESTAMP} AND start_time < {_GO_LIVE_TIMESTAMP}", table="readings")}, {seasonal_cte()}
    SELECT DISTINCT grp, bucket_start::TIME AS clock, expected_count, fence FROM seasonal),
live AS (
    SELECT direction, category, start_time, vehicle_count FROM readings WHERE start_time >= {_GO_LIVE_TIMESTAMP}
    UNION ALL SELECT NULL, category, {_GO_LIVE_TIMESTAMP}, 0 FROM readings WHERE start_time >= {_GO_LIVE_TIMESTAMP}),
{regular_series_cte("category", table="live")}
SELECT r.grp AS category, bucket_start, total_count, expected_count, fence
FROM regular r JOIN pattern p ON p.grp = r.grp AND clock = bucket_start::TIME
WHERE abs(total_count - expected_count) > fence + 1e-9"""
