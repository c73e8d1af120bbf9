"""DuckDB SQL reference queries for the data-quality jobs."""

from lanetally.plans.shared_sql import (
    COUNT_VALUE_COLUMNS,
    TOTAL_COUNT_EXPR,
    device_id_sql,
    time_bucket_sql,
)


def _feed_findings_sql(
    feed: str,
    table: str,
    start_col: str,
    end_col: str,
    bad_count_expr: str,
    names_expr: str,
) -> str:
    return f"""
SELECT source_name, '{feed}' AS feed, count(*) AS input_rows,
       count(*) FILTER (category IS NULL OR {start_col} IS NULL) AS dropped_rows,
       count(*) FILTER ({bad_count_expr}) AS bad_count_rows,
       count(*) FILTER (({names_expr}) IS NULL) AS unnamed_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM {table}) once
                   WHERE once.source_name = sent.source_name) AS resent_rows,
       count(*) FILTER (received_at > {end_col} + INTERVAL 60 MINUTES) AS late_rows
FROM {table} sent GROUP BY source_name"""


FEED_FINDINGS = " UNION ALL ".join(
    [
        _feed_findings_sql(
            "od",
            "od_matrix",
            "starttime",
            "endtime",
            "isfinite(vehicle_count) IS NOT TRUE",
            "deviceid || origin || destination",
        ),
        _feed_findings_sql(
            "gate",
            "gate_data",
            "trajectory_start_time",
            "trajectory_end_time",
            "false",
            "device_id || gate_name",
        ),
    ]
)

COUNT_TABLE_FINDINGS = f"""WITH tested AS (
    SELECT id, start_time IS NULL AS null_start, start_time <> {time_bucket_sql("start_time")} AS off_grid,
           start_time IS NOT NULL AND end_time IS DISTINCT FROM start_time + INTERVAL 15 MINUTES AS bad_end,
           interval_minutes IS DISTINCT FROM 15 AS bad_interval, category IS NULL AS null_category,
           coalesce(direction, '') = '' AS no_direction, vehicle_count IS NULL AS null_count,
           vehicle_count < 0 AS negative_count,
           length(direction) > 255 OR length(category) > 100 OR length(device_id) > 150 AS too_long,
           id > min(id) OVER (PARTITION BY direction, category, start_time, end_time, device_id) AS repeated_grain
    FROM traffic_counts
    UNION ALL BY NAME SELECT NULL::BIGINT AS id)
SELECT check_name, count(id) FILTER (failed) AS failed_rows, min(id) FILTER (failed) AS first_id,
       count(id) AS checked_rows
FROM tested UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE (id)))) GROUP BY ALL"""

DEDUPLICATED_COUNTS = f"SELECT min(id) AS id, {COUNT_VALUE_COLUMNS}, count(*) AS copies FROM traffic_counts GROUP BY ALL"

FEED_AND_STORED_TOTALS = f"""WITH sent AS (
    SELECT {device_id_sql("deviceid")} AS device_id, starttime::DATE AS date, category,
           CASE WHEN isfinite(vehicle_count) THEN trunc(vehicle_count)::BIGINT END AS vehicle_count
    FROM od_matrix
    UNION ALL SELECT {device_id_sql("device_id")}, trajectory_start_time::DATE, category, 1 FROM gate_data),
feeds AS (
    SELECT device_id, date, {TOTAL_COUNT_EXPR} AS feed_count
    FROM sent WHERE category IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
store AS (
    SELECT coalesce(device_id, 'None') AS device_id, start_time::DATE AS date, {TOTAL_COUNT_EXPR} AS stored_count
    FROM traffic_counts WHERE category IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
SELECT device_id, date, feed_count, stored_count,
       CASE WHEN stored_count IS NULL THEN 'feed_only' WHEN feed_count IS NULL THEN 'store_only'
            WHEN feed_count = stored_count THEN 'equal' ELSE 'differs' END AS status
FROM feeds FULL JOIN store USING (device_id, date)"""
