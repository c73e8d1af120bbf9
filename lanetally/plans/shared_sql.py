"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They deliberately use a naive approach, with dense time grids and self-joins, to stay independent of the
optimizations in the Spark code.
"""

COUNT_VALUE_COLUMNS = "direction, category, start_time, end_time, interval_minutes, device_id, vehicle_count"

REASON_EXPR = """CASE WHEN coalesce(vehicle_count, 0) = 0 THEN 'data_lack' WHEN isodow(start_time) >= 6 THEN 'weekday'
    WHEN vehicle_count < 10 THEN 'data_lack' ELSE 'unknown' END"""

TOTAL_COUNT_EXPR = "sum(coalesce(vehicle_count, 0))::BIGINT"

BEFORE_CUTOFF = "start_time < TIMESTAMP '2024-03-25'"


def strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')"


def device_id_sql(host_col: str, port_col: str = "port") -> str:
    suffix = f"CASE WHEN {port_col} <> 'nan' AND {strip_sql(port_col)} <> '' THEN ':' || {strip_sql(port_col)} ELSE '' END"
    return strip_sql(f"coalesce({host_col}, 'None')") + " || " + suffix


def time_bucket_sql(time_col: str, minutes: int = 15) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTES, {time_col})"


def featured_cte(table: str = "traffic_counts") -> str:
    """Build the ``featured`` CTE: count rows with calendar features and a default for missing directions."""
    return f"""featured AS (
    SELECT * REPLACE (coalesce(nullif(direction, ''), 'unknown') AS direction),
           (isodow(start_time) - 1)::INT AS weekday, hour(start_time)::INT AS hour, start_time::DATE AS date
    FROM {table})"""


def regular_series_cte(
    group_col: str,
    predicate: str = "true",
    minutes: int = 15,
    table: str = "traffic_counts",
) -> str:
    """Build the ``featured`` CTE and ``regular``, a gap-filled time series for each ``grp``."""
    return f"""{featured_cte(table)},
filled AS (
    SELECT {group_col} AS grp, {time_bucket_sql("start_time", minutes)} AS bucket_start, {TOTAL_COUNT_EXPR} AS total, count(*) AS n
    FROM featured WHERE {group_col} IS NOT NULL AND start_time IS NOT NULL AND {predicate} GROUP BY ALL),
grid AS (
    SELECT grp,
           unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL {minutes} MINUTES)) AS bucket_start
    FROM filled GROUP BY grp),
regular AS (
    SELECT grp, bucket_start, coalesce(total, 0) AS total_count, coalesce(n, 0) AS stored_rows,
           row_number() OVER (PARTITION BY grp ORDER BY bucket_start) AS pos
    FROM grid LEFT JOIN filled USING (grp, bucket_start))"""


FENCE_EXPR = """4 * quantile_cont(residual, 0.75) OVER (PARTITION BY grp)
    - 3 * quantile_cont(residual, 0.25) OVER (PARTITION BY grp)"""


def seasonal_cte(period: int = 96) -> str:
    """Build the ``seasonal`` CTE: the buckets in ``regular`` scored against their group's seasonal profile."""
    return f"""expected AS (
    SELECT *, avg(total_count) OVER (PARTITION BY grp, pos % {period}) AS expected_count FROM regular),
residuals AS (SELECT *, abs(total_count - expected_count) AS residual FROM expected),
fenced AS (SELECT *, {FENCE_EXPR} AS fence FROM residuals),
seasonal AS (SELECT *, residual > fence + 1e-9 AS flagged FROM fenced)"""


def seasonal_rows_cte(
    group_col: str, predicate: str = "true", table: str = "traffic_counts"
) -> str:
    """Build the CTEs through ``seasonal``, plus ``judged``: ``featured`` rows joined to their bucket's anomaly flag."""
    return f"""{regular_series_cte(group_col, predicate, table=table)},
{seasonal_cte()},
judged AS (
    SELECT f.*, s.flagged, {REASON_EXPR} AS reason
    FROM featured f JOIN seasonal s ON s.grp = f.{group_col} AND s.bucket_start = {time_bucket_sql("f.start_time")}
    WHERE {predicate})"""


MEDIAN_MODELS_CTE = """models AS (
    SELECT model_name, quantile_level, intercept, lag_weights[1:256] AS weights FROM forecast_models
    QUALIFY row_number() OVER (PARTITION BY model_name
                               ORDER BY round(abs(quantile_level - 0.5), 12), quantile_level) = 1)"""

HISTORIES_CTE = """histories AS (
    SELECT *, list(total_count::DOUBLE) OVER (PARTITION BY grp ORDER BY pos ROWS BETWEEN 256 PRECEDING AND 1 PRECEDING)
              AS history
    FROM regular)"""

LINEAR_FORECASTS_CTE = f"""{MEDIAN_MODELS_CTE},
{HISTORIES_CTE},
forecasts AS (
    SELECT h.* EXCLUDE (history), model_name, quantile_level,
           intercept + list_dot_product(list_reverse(history)[1:len(weights)], weights) AS forecast
    FROM histories h JOIN models ON pos > len(weights))"""

BASE_ERRORS_CTE = f"""{LINEAR_FORECASTS_CTE},
errors AS (SELECT *, abs(total_count - forecast) AS anomaly_score FROM forecasts WHERE model_name = 'base')"""

DAILY_LAG_ERRORS_CTE = """errors AS (
    SELECT *, abs(total_count - lag(total_count, 96) OVER (PARTITION BY grp ORDER BY pos))::DOUBLE AS anomaly_score
    FROM regular QUALIFY pos > 256)"""

POOLED_THRESHOLD_CTE = """thresholded AS (SELECT *, (SELECT quantile_cont(anomaly_score, 0.99) FROM errors) AS threshold FROM errors),
pooled AS (SELECT *, threshold > 0 AND anomaly_score >= threshold - 1e-9 AS flagged FROM thresholded)"""

READINGS_CTE = f"""readings AS (
    SELECT source_name, 'od' AS feed, coalesce(origin, 'None') || ' - ' || coalesce(destination, 'None') AS direction,
           category, {time_bucket_sql("starttime")} AS start_time, {device_id_sql("deviceid")} AS device_id,
           trunc(vehicle_count)::BIGINT AS vehicle_count, received_at
    FROM od_matrix WHERE category IS NOT NULL AND starttime IS NOT NULL AND isfinite(vehicle_count)
    UNION ALL
    SELECT source_name, 'gate', coalesce(gate_name, 'None'), category, {time_bucket_sql("trajectory_start_time")},
           {device_id_sql("device_id")}, 1, received_at
    FROM gate_data WHERE category IS NOT NULL AND trajectory_start_time IS NOT NULL)"""

ROLLUPS_CTE = f"""{READINGS_CTE},
rollups AS (
    SELECT source_name, feed, direction, category, start_time, start_time + INTERVAL 15 MINUTES AS end_time,
           15::DOUBLE AS interval_minutes, device_id, {TOTAL_COUNT_EXPR} AS vehicle_count
    FROM readings GROUP BY ALL)"""
