"""DuckDB reference queries for the expected contents of the count streams' tables once all rows have arrived."""

from lanetally.plans.shared_sql import (
    ROLLUPS_CTE,
    TOTAL_COUNT_EXPR,
    device_id_sql,
    time_bucket_sql,
)

COUNTS_PER_SOURCE_AND_FEED = f"WITH {ROLLUPS_CTE} SELECT * FROM rollups"

DISTINCT_CROSSING_COUNTS = f"""
SELECT coalesce(gate_name, 'None') AS direction, category, {time_bucket_sql("trajectory_start_time")} AS start_time,
       {device_id_sql("device_id")} AS device_id, count(*) AS vehicle_count
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM gate_data)
WHERE category IS NOT NULL AND trajectory_start_time IS NOT NULL GROUP BY 1, 2, 3, 4"""

PUNCTUAL_AND_LATE_COUNTS = f"""WITH placed AS (
    SELECT *, {time_bucket_sql("trajectory_start_time")} AS bucket_start FROM gate_data)
SELECT source_name, category, bucket_start,
       count(*) FILTER (received_at <= bucket_start + INTERVAL 75 MINUTES) AS on_time_count,
       count(*) FILTER (received_at > bucket_start + INTERVAL 75 MINUTES) AS late_count
FROM placed WHERE category IS NOT NULL AND bucket_start IS NOT NULL GROUP BY ALL"""

DEVICE_SESSIONS = f"""WITH moments AS (
    SELECT {device_id_sql("device_id")} AS device_id, trajectory_start_time AS moment, count(*) AS n
    FROM gate_data WHERE trajectory_start_time IS NOT NULL GROUP BY 1, 2),
breaks AS (
    SELECT *, moment >= lag(moment) OVER (PARTITION BY device_id ORDER BY moment) + INTERVAL 30 MINUTES AS opens
    FROM moments),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY moment) AS spell FROM breaks)
SELECT device_id, min(moment) AS first_crossing, max(moment) AS last_crossing, sum(n)::BIGINT AS crossings
FROM numbered GROUP BY device_id, spell"""

DAILY_TOP_DIRECTIONS = f"""WITH totals AS (
    SELECT start_time::DATE AS date, direction, {TOTAL_COUNT_EXPR} AS total_count
    FROM traffic_counts WHERE direction IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY total_count DESC, direction)::INT AS direction_rank,
       direction, total_count
FROM totals QUALIFY direction_rank <= 10"""
