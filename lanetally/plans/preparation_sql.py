"""DuckDB SQL reference queries for the preparation jobs."""

from lanetally.plans.shared_sql import (
    HISTORIES_CTE,
    REASON_EXPR,
    featured_cte,
    regular_series_cte,
)

ONE_WEEK_CAR_COUNTS = """SELECT * FROM traffic_counts
WHERE category = 'car' AND start_time BETWEEN TIMESTAMP '2024-03-11 06:00:00' AND TIMESTAMP '2024-03-17 09:00:00'"""

ROWS_WITH_CALENDAR = (
    f"WITH {featured_cte()} SELECT *, {REASON_EXPR} AS reason FROM featured"
)

DIRECTION_SERIES = f"""WITH {regular_series_cte("direction")}
SELECT grp AS direction, bucket_start, total_count, stored_rows FROM regular"""

COVERAGE = " UNION ALL ".join(f"""(WITH {regular_series_cte(group)}
SELECT '{group}' AS grouped_by, grp AS group_value, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       count(*) AS points, count(*) FILTER (stored_rows > 0) AS filled_points,
       count(*) FILTER (pos > 256) AS forecast_windows, count(*) <= 256 AS skipped,
       sum(stored_rows)::BIGINT AS stored_rows
FROM regular GROUP BY grp)""" for group in ("category", "direction"))

SCALED_WINDOWS = """WITH counted AS (
    SELECT id, category, start_time, coalesce(vehicle_count, 0) AS x FROM traffic_counts WHERE category IS NOT NULL),
scaled AS (
    SELECT id, category, row_number() OVER (whole ORDER BY start_time NULLS LAST, id) AS row_position,
           coalesce((x - min(x) OVER whole) / nullif(max(x) OVER whole - min(x) OVER whole, 0), 0) AS x
    FROM counted WINDOW whole AS (PARTITION BY category))
SELECT id, category, row_position,
       list(x) OVER (PARTITION BY category ORDER BY row_position ROWS 95 PRECEDING) AS scaled_values
FROM scaled QUALIFY row_position >= 96"""

CONTEXTS = f"""WITH {regular_series_cte("category")}, {HISTORIES_CTE}
SELECT grp AS category, bucket_start, total_count, history AS context_values FROM histories WHERE pos > 256"""

IMPUTED_DEVICE_SERIES = f"""WITH {regular_series_cte("device_id", "vehicle_count IS NOT NULL")}
SELECT grp AS device_id, bucket_start,
       if(stored_rows > 0, total_count, avg(total_count) FILTER (stored_rows > 0)
          OVER (PARTITION BY grp, bucket_start::TIME, isodow(bucket_start) >= 6))::DOUBLE AS filled_count,
       stored_rows = 0 AS imputed
FROM regular"""
