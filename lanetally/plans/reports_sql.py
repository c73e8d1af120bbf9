"""DuckDB reference queries for the report jobs."""

from lanetally.plans.ingest_sql import LOADED_SOURCES_CTE
from lanetally.plans.shared_sql import (
    BASE_ERRORS_CTE,
    BEFORE_CUTOFF,
    POOLED_THRESHOLD_CTE,
    REASON_EXPR,
    ROLLUPS_CTE,
    TOTAL_COUNT_EXPR,
    device_id_sql,
    featured_cte,
    time_bucket_sql,
    regular_series_cte,
    seasonal_rows_cte,
    strip_sql,
)

SEASONAL_REPORT = f"""WITH {seasonal_rows_cte("category")}
SELECT * EXCLUDE (flagged, reason), 1::DOUBLE AS anomaly_score, reason FROM judged WHERE flagged"""

FORECAST_REPORT = f"""WITH {regular_series_cte("category")}, {BASE_ERRORS_CTE}, {POOLED_THRESHOLD_CTE}
SELECT f.*, anomaly_score, {REASON_EXPR} AS reason
FROM featured f JOIN pooled ON grp = category AND bucket_start = {time_bucket_sql("start_time")} WHERE flagged"""

UNBUCKETED_FORECAST_REPORT = f"""WITH {featured_cte()},
regular AS (
    SELECT category AS grp, start_time AS bucket_start, {TOTAL_COUNT_EXPR} AS total_count,
           row_number() OVER (PARTITION BY category ORDER BY start_time) AS pos
    FROM featured WHERE category IS NOT NULL AND start_time IS NOT NULL GROUP BY category, start_time),
{BASE_ERRORS_CTE}, {POOLED_THRESHOLD_CTE}
SELECT f.*, anomaly_score, {REASON_EXPR} AS reason
FROM featured f JOIN pooled ON grp = category AND bucket_start = start_time WHERE flagged"""

REPORTS_OF_BOTH_GROUPINGS = " UNION ALL ".join(f"""(WITH {seasonal_rows_cte(group_col)}
SELECT '{group_col}' AS grouped_by, id, {group_col} AS group_value, start_time, vehicle_count, reason
FROM judged WHERE flagged)""" for group_col in ("category", "direction"))

REPORT_ON_FEEDS = f"""WITH {ROLLUPS_CTE}, {seasonal_rows_cte("category", table="rollups")}
SELECT source_name, feed, direction, category, start_time, device_id, vehicle_count, reason FROM judged WHERE flagged"""

SERIES_WITH_FLAGGED_POINTS = f"""WITH {seasonal_rows_cte("category")},
times AS (SELECT category, start_time, {TOTAL_COUNT_EXPR} AS total_count, bool_or(flagged) AS has_anomaly FROM judged GROUP BY ALL)
SELECT times.*, id, vehicle_count, reason
FROM times LEFT JOIN (SELECT * FROM judged WHERE flagged) USING (category, start_time)"""

FLAGS_OVER_TIME = f"""WITH {seasonal_rows_cte("direction")}
SELECT start_time, {TOTAL_COUNT_EXPR} AS total_count, count(*) FILTER (flagged) AS flagged_rows, bool_or(flagged) AS has_anomaly
FROM judged GROUP BY ALL"""

ROWS_PER_REASON = f"""WITH {seasonal_rows_cte("direction")}
SELECT direction, reason, count(*) AS flagged_rows FROM judged WHERE flagged GROUP BY ALL"""

FIRST_REPORT_ROWS = f"""SELECT id, vehicle_count, anomaly_score, reason, count(*) OVER () AS report_rows
FROM ({SEASONAL_REPORT}) ORDER BY id LIMIT 10"""

REFRESHED_REPORT = f"""WITH
earlier AS (WITH {seasonal_rows_cte("category", BEFORE_CUTOFF)} SELECT id FROM judged WHERE flagged),
later AS (SELECT id FROM ({SEASONAL_REPORT}))
SELECT id, category, start_time, vehicle_count,
       CASE WHEN id NOT IN (FROM later) THEN 'withdrawn' WHEN id IN (FROM earlier) THEN 'kept' ELSE 'new' END AS status
FROM traffic_counts WHERE id IN (FROM earlier UNION FROM later)"""

REPORT_WITH_WEATHER = f"""WITH bad_hours AS (
    SELECT {strip_sql("device_id")} AS device, date_trunc('hour', observed_at) AS clock_hour FROM weather_observations
    WHERE (rain_mm >= 2.5 AND NOT isnan(rain_mm)) OR (snow_cm >= 0.5 AND NOT isnan(snow_cm))
       OR (wind_kmh >= 62 AND NOT isnan(wind_kmh)) OR (visibility_m >= 0 AND visibility_m < 1000))
SELECT * REPLACE (
    CASE WHEN EXISTS (FROM bad_hours WHERE device = device_id AND clock_hour = date_trunc('hour', start_time))
         THEN 'weather' ELSE reason END AS reason)
FROM ({SEASONAL_REPORT})"""

REPORTS_PER_TARGET = f"""WITH {LOADED_SOURCES_CTE},
stored AS (SELECT *, [target, category] AS series, count(*) OVER (PARTITION BY target) AS rows_written FROM loaded),
{regular_series_cte("series", table="stored")}, {BASE_ERRORS_CTE},
judged AS (SELECT *, quantile_cont(anomaly_score, 0.99) OVER (PARTITION BY grp[1]) AS threshold FROM errors)
SELECT target AS target_table, rows_written, direction, category, start_time, device_id, vehicle_count, anomaly_score,
       {REASON_EXPR} AS reason
FROM featured JOIN judged ON grp = series AND bucket_start = start_time
WHERE threshold > 0 AND anomaly_score >= threshold - 1e-9"""

TIMED_GATE_COUNTS = f"""WITH timed AS (
    SELECT source_name, coalesce(gate_name, 'None') AS gate, category, {time_bucket_sql("trajectory_start_time")} AS start_time,
           {device_id_sql("device_id")} AS device, count(*) AS vehicle_count,
           avg(epoch_us(trajectory_end_time) - epoch_us(trajectory_start_time))
               FILTER (trajectory_end_time >= trajectory_start_time) / 1e6 AS crossing_seconds
    FROM gate_data WHERE category IS NOT NULL AND trajectory_start_time IS NOT NULL GROUP BY ALL)
SELECT source_name, coalesce(nullif(gate, ''), 'unknown') AS direction, category, start_time,
       start_time + INTERVAL 15 MINUTES AS end_time, 15::DOUBLE AS interval_minutes, device AS device_id, vehicle_count,
       crossing_seconds
FROM timed"""
