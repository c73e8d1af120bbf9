"""DuckDB SQL reference queries for the profile jobs."""

from lanetally.plans.shared_sql import TOTAL_COUNT_EXPR, device_id_sql, featured_cte

_RANKED_CTE = f"""ranked AS (
    SELECT direction, {TOTAL_COUNT_EXPR} AS direction_total,
           row_number() OVER (ORDER BY direction_total DESC, direction)::INT AS direction_rank
    FROM traffic_counts WHERE direction IS NOT NULL GROUP BY direction)"""

_FACETED_CTE = f"""{featured_cte()},
faceted AS (
    SELECT 'category' AS facet, category AS facet_value, start_time, vehicle_count FROM featured
    UNION ALL SELECT 'direction', direction, start_time, vehicle_count FROM featured)"""

CHART_TABLES = f"""WITH {_RANKED_CTE}
SELECT 'total' AS section, NULL::VARCHAR AS label, start_time, NULL::INT AS weekday, NULL::INT AS hour,
       {TOTAL_COUNT_EXPR} AS total_count
FROM traffic_counts WHERE start_time IS NOT NULL GROUP BY start_time
UNION ALL
SELECT 'category', category, NULL, NULL, NULL, {TOTAL_COUNT_EXPR} FROM traffic_counts WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'top_direction', direction, NULL, NULL, NULL, direction_total FROM ranked WHERE direction_rank <= 10
UNION ALL
SELECT 'direction_series', direction, start_time, NULL, NULL, {TOTAL_COUNT_EXPR}
FROM traffic_counts JOIN ranked USING (direction)
WHERE direction_rank <= 5 AND start_time IS NOT NULL GROUP BY direction, start_time
UNION ALL
SELECT 'heatmap', NULL, NULL, (cell // 24)::INT, (cell % 24)::INT, {TOTAL_COUNT_EXPR}
FROM range(168) week(cell) LEFT JOIN traffic_counts ON cell = (isodow(start_time) - 1) * 24 + hour(start_time)
GROUP BY cell"""

BUSIEST_DIRECTION_SERIES = f"""WITH {_RANKED_CTE}
SELECT direction, start_time, direction_rank, direction_total,
       direction[1:30] || if(length(direction) > 30, '...', '') AS short_label, {TOTAL_COUNT_EXPR} AS total_count
FROM traffic_counts JOIN ranked USING (direction) WHERE direction_rank <= 5 AND start_time IS NOT NULL GROUP BY ALL"""

FACET_SERIES = f"""WITH {_FACETED_CTE}
SELECT facet, facet_value, start_time, {TOTAL_COUNT_EXPR} AS total_count FROM faceted
WHERE start_time IS NOT NULL AND (facet_value IS NOT NULL OR (SELECT count(category) FROM traffic_counts) = 0)
GROUP BY ALL"""

FACET_TOTALS = f"""WITH {_FACETED_CTE}
SELECT facet, facet_value, count(*) AS stored_rows, {TOTAL_COUNT_EXPR} AS total_count,
       row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS name_position,
       row_number() OVER (PARTITION BY facet ORDER BY total_count DESC, facet_value) AS size_position
FROM faceted WHERE facet_value IS NOT NULL GROUP BY facet, facet_value"""

_HOUR_COLUMNS = ", ".join(
    f"coalesce(sum(vehicle_count) FILTER (hour(start_time) = {hour}), 0)::BIGINT AS h{hour:02d}"
    for hour in range(24)
)

WEEKDAY_HOUR_GRID = f"""SELECT weekday::INT AS weekday, {_HOUR_COLUMNS}
FROM range(7) week(weekday) LEFT JOIN traffic_counts ON weekday = isodow(start_time) - 1 GROUP BY weekday"""

ZONE_FLOWS = f"""WITH flows AS (
    SELECT {device_id_sql("deviceid")} AS device_id, coalesce(origin, 'None') AS origin,
           coalesce(destination, 'None') AS destination, sum(trunc(vehicle_count)::BIGINT)::BIGINT AS total_count
    FROM od_matrix WHERE category IS NOT NULL AND starttime IS NOT NULL AND isfinite(vehicle_count) GROUP BY ALL)
SELECT *, sum(total_count) OVER (PARTITION BY device_id, origin)::BIGINT AS origin_total,
       total_count / nullif(origin_total, 0) AS origin_share
FROM flows"""

PEAK_HOURS = f"""WITH {featured_cte()},
hours AS (
    SELECT direction, date, {TOTAL_COUNT_EXPR} AS day_count,
           unnest(generate_series(date::TIMESTAMP, date + INTERVAL 23 HOURS, INTERVAL 15 MINUTES)) AS peak_start
    FROM featured WHERE date IS NOT NULL GROUP BY direction, date),
summed AS (
    SELECT h.direction, h.date, peak_start, {TOTAL_COUNT_EXPR} AS peak_count, day_count
    FROM hours h LEFT JOIN featured f ON f.direction = h.direction AND f.date = h.date
         AND start_time >= peak_start AND start_time < peak_start + INTERVAL 1 HOUR
    GROUP BY ALL)
SELECT * FROM summed
QUALIFY row_number() OVER (PARTITION BY direction, date ORDER BY peak_count DESC, peak_start) = 1"""
