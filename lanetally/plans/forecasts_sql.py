"""DuckDB reference queries for the forecast jobs."""

from lanetally.plans.shared_sql import (
    BASE_ERRORS_CTE,
    HISTORIES_CTE,
    LINEAR_FORECASTS_CTE,
    MEDIAN_MODELS_CTE,
    POOLED_THRESHOLD_CTE,
    DAILY_LAG_ERRORS_CTE,
    time_bucket_sql,
    regular_series_cte,
    seasonal_cte,
)

ONE_STEP_FORECASTS = f"""WITH {regular_series_cte("direction")}, {LINEAR_FORECASTS_CTE}
SELECT model_name, grp AS direction, bucket_start, quantile_level, total_count, forecast FROM forecasts"""

DAY_AHEAD_FORECASTS = f"""WITH RECURSIVE {regular_series_cte("direction")}, {MEDIAN_MODELS_CTE},
ahead AS (
    SELECT grp, 0 AS steps_ahead, max(bucket_start) AS bucket_start,
           list(total_count::DOUBLE ORDER BY pos DESC)[1:256] AS newest_first
    FROM regular GROUP BY grp HAVING count(*) >= 256
    UNION ALL
    SELECT grp, steps_ahead + 1, bucket_start + INTERVAL 15 MINUTES,
           list_prepend(intercept + list_dot_product(newest_first, weights), newest_first[1:255])
    FROM ahead JOIN models ON model_name = 'base' WHERE steps_ahead < 96)
SELECT grp AS direction, steps_ahead, bucket_start, newest_first[1] AS forecast FROM ahead WHERE steps_ahead > 0"""

ERRORS_PER_FORECASTER = f"""WITH {regular_series_cte("direction")}, {LINEAR_FORECASTS_CTE},
misses AS (
    SELECT grp, pos, model_name AS forecaster, forecast - total_count AS miss FROM forecasts WHERE model_name = 'base'
    UNION ALL SELECT grp, pos, 'previous_bucket', history[-1] - total_count FROM histories
    UNION ALL SELECT grp, pos, 'previous_day', history[-96] - total_count FROM histories)
SELECT grp AS direction, forecaster, count(*) AS scored_buckets, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(miss) AS bias
FROM misses WHERE pos > 256 GROUP BY ALL"""

ROW_SCORES = f"""WITH {regular_series_cte("direction")}, {DAILY_LAG_ERRORS_CTE}, {POOLED_THRESHOLD_CTE}
SELECT id, coalesce(anomaly_score, 0) AS anomaly_score, coalesce(flagged, false)::INT AS label
FROM featured LEFT JOIN pooled ON grp = direction AND bucket_start = {time_bucket_sql("start_time")}"""

MEDIAN_SCORES = f"""WITH {regular_series_cte("category")}, {HISTORIES_CTE},
errors AS (
    SELECT grp, bucket_start, total_count, list_median(history) AS forecast,
           abs(total_count - forecast) AS anomaly_score
    FROM histories WHERE pos > 256),
{POOLED_THRESHOLD_CTE}
SELECT grp AS category, * EXCLUDE (grp) FROM pooled"""

ALERTS_PER_QUANTILE = f"""WITH {regular_series_cte("category")}, {DAILY_LAG_ERRORS_CTE},
quantiles AS (
    SELECT unnest([0.5, 0.9, 0.95, 0.99, 0.999])::DOUBLE AS quantile_level,
           unnest(quantile_cont(anomaly_score, [0.5, 0.9, 0.95, 0.99, 0.999])) AS value, max(anomaly_score) AS largest
    FROM errors)
SELECT quantile_level, if(value = 0, largest + 1e-8, value) AS threshold, count(anomaly_score) AS flagged_buckets,
       coalesce(sum(stored_rows), 0)::BIGINT AS flagged_rows
FROM quantiles LEFT JOIN errors ON value > 0 AND anomaly_score >= value - 1e-9 GROUP BY ALL"""

BUCKETS_ABOVE_GROUP_THRESHOLD = f"""WITH {regular_series_cte("direction")}, {BASE_ERRORS_CTE}
SELECT grp AS direction, bucket_start, total_count, anomaly_score,
       quantile_cont(anomaly_score, 0.99) OVER (PARTITION BY grp) AS threshold
FROM errors QUALIFY threshold > 0 AND anomaly_score >= threshold - 1e-9"""

DETECTOR_AGREEMENT = f"""WITH {regular_series_cte("category")}, {seasonal_cte()}, {DAILY_LAG_ERRORS_CTE}, {POOLED_THRESHOLD_CTE}
SELECT grp AS category, count(*) FILTER (s.flagged AND p.flagged) AS both_flagged,
       count(*) FILTER (s.flagged AND NOT p.flagged) AS seasonal_only,
       count(*) FILTER (NOT s.flagged AND p.flagged) AS forecast_only,
       count(*) FILTER (NOT s.flagged AND NOT p.flagged) AS neither_flagged
FROM seasonal s JOIN pooled p USING (grp, bucket_start) GROUP BY grp"""
