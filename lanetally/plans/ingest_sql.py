"""DuckDB reference queries for the ingest jobs. Generated ids are arbitrary, so results with new rows omit ``id``."""

from lanetally.plans.shared_sql import (
    COUNT_VALUE_COLUMNS,
    READINGS_CTE,
    ROLLUPS_CTE,
    TOTAL_COUNT_EXPR,
    strip_sql,
)

LOADED_SOURCES_CTE = f"""{ROLLUPS_CTE},
sources AS (
    SELECT *, list_position = min(list_position) OVER () AS is_default,
           coalesce(database_name, '') <> '' AND source_name NOT IN (
               SELECT source_name FROM od_matrix WHERE isfinite(vehicle_count) IS NOT TRUE) AS sound,
           CASE WHEN database_name <> '' THEN coalesce(nullif({strip_sql("target_table")}, ''),
               'traffic_counts_from_' || translate(database_name, ' -', '__')) END AS target
    FROM feed_sources),
loaded AS (SELECT * FROM rollups JOIN sources USING (source_name) WHERE sound)"""

MOVEMENT_COUNTS = f"WITH {ROLLUPS_CTE} SELECT source_name, {COUNT_VALUE_COLUMNS} FROM rollups WHERE feed = 'od'"

CROSSING_COUNTS = f"WITH {ROLLUPS_CTE} SELECT source_name, {COUNT_VALUE_COLUMNS} FROM rollups WHERE feed = 'gate'"

COUNTS_AFTER_APPEND = f"""WITH {LOADED_SOURCES_CTE}
SELECT {COUNT_VALUE_COLUMNS} FROM traffic_counts UNION ALL SELECT {COUNT_VALUE_COLUMNS} FROM loaded WHERE is_default"""

COUNTS_AFTER_REPLACE = f"""WITH {LOADED_SOURCES_CTE}
SELECT {COUNT_VALUE_COLUMNS} FROM traffic_counts WHERE NOT (SELECT sound FROM sources WHERE is_default)
UNION ALL SELECT {COUNT_VALUE_COLUMNS} FROM loaded WHERE is_default"""

COUNTS_OF_ALL_SOURCES = (
    f"WITH {LOADED_SOURCES_CTE} SELECT {COUNT_VALUE_COLUMNS} FROM loaded"
)

ROWS_WRITTEN_PER_SOURCE = f"""WITH {LOADED_SOURCES_CTE}
SELECT source_name, target AS target_table, CASE WHEN sound THEN 'ok' ELSE 'error' END AS status,
       (SELECT count(*) FROM loaded WHERE loaded.source_name = sources.source_name) AS rows_written,
       (SELECT count(*) FROM loaded) AS total_rows
FROM sources"""

STORED_ROWS_PER_SOURCE_AND_DAY = f"""WITH {LOADED_SOURCES_CTE}
SELECT source_name, start_time::DATE AS date, count(*) AS stored_rows, {TOTAL_COUNT_EXPR} AS total_count
FROM loaded GROUP BY ALL"""

COUNTS_AFTER_UPSERT = f"""WITH {ROLLUPS_CTE},
fresh AS (
    SELECT direction, category, start_time, end_time, interval_minutes, device_id, {TOTAL_COUNT_EXPR} AS vehicle_count
    FROM rollups GROUP BY ALL),
lowest AS (SELECT direction, category, start_time, device_id, min(id) AS old_id FROM traffic_counts GROUP BY ALL)
SELECT {COUNT_VALUE_COLUMNS}, CASE WHEN old_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome, old_id
FROM fresh LEFT JOIN lowest USING (direction, category, start_time, device_id)
UNION ALL
SELECT {COUNT_VALUE_COLUMNS}, 'kept', id
FROM traffic_counts ANTI JOIN fresh USING (direction, category, start_time, device_id)"""

COUNTS_WITH_LOAD_DATES = f"""WITH {READINGS_CTE}
SELECT feed, direction, category, start_time, device_id, {TOTAL_COUNT_EXPR} AS vehicle_count,
       min(received_at)::DATE AS first_load, max(received_at)::DATE AS last_load
FROM readings GROUP BY ALL"""

COUNTS_AFTER_BACKFILL = f"""WITH {ROLLUPS_CTE}
SELECT {COUNT_VALUE_COLUMNS} FROM traffic_counts WHERE start_time::DATE IS DISTINCT FROM DATE '2024-03-31'
UNION ALL SELECT {COUNT_VALUE_COLUMNS} FROM rollups WHERE start_time::DATE = DATE '2024-03-31'"""
