"""DuckDB reference queries for the export jobs."""

from lanetally.plans.shared_sql import device_id_sql, time_bucket_sql


def _field_sql(od_name: str, gate_name: str | None = None) -> str:
    return f"nullif(fields[list_position(header, if(feed = 'od', '{od_name}', '{gate_name or od_name}'))], '')"


_FILES_CTE = r"""split AS (
    SELECT export_id, feed, regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines,
           CASE feed WHEN 'od' THEN ['category', 'count', 'destination', 'deviceid', 'origin', 'starttime']
                     WHEN 'gate' THEN ['category', 'device_id', 'name', 'trajectory_start_time'] ELSE [] END AS needed
    FROM feed_exports),
headed AS (SELECT *, string_split(replace(lower(lines[1]), ' ', '_'), ';') AS header FROM split),
files AS (
    SELECT *,
           coalesce(array_to_string([n FOR n IN needed IF NOT list_contains(header, n)], ','), '') AS missing_columns,
           coalesce(array_to_string([n FOR n IN needed IF len([h FOR h IN header IF h = n]) > 1], ','), '')
               AS repeated_columns,
           feed IN ('od', 'gate') AND missing_columns = '' AND repeated_columns = '' AS accepted
    FROM headed)"""

_LINES_CTE = rf"""{_FILES_CTE},
numbered AS (
    SELECT export_id, feed, header, generate_subscripts(lines, 1)::INT AS line_number, unnest(lines) AS line_text
    FROM files WHERE accepted),
cut AS (SELECT *, string_split(line_text, ';') AS fields FROM numbered WHERE line_number > 1 AND line_text <> ''),
named AS (
    SELECT *, {_field_sql("category")} AS category, {_field_sql("starttime", "trajectory_start_time")} AS start_text,
           {_field_sql("count")} AS count_text, {_field_sql("deviceid", "device_id")} AS host, {_field_sql("port")} AS port
    FROM cut),
checked AS (
    SELECT *, CASE
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN category IS NULL THEN 'no_category'
        WHEN start_text IS NULL THEN 'no_start'
        WHEN NOT regexp_full_match(start_text, '\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
          OR strftime(try_cast(start_text[1:19] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
             IS DISTINCT FROM replace(start_text[1:19], 'T', ' ') THEN 'bad_start'
        WHEN feed = 'od' AND regexp_full_match(count_text, '-?\d+(\.\d+)?') IS NOT TRUE THEN 'bad_count'
    END AS problem
    FROM named)"""

HEADER_FINDINGS = f"""WITH {_FILES_CTE}
SELECT export_id, missing_columns, repeated_columns, list_contains(header, 'port') AS has_port,
       len([line FOR line IN lines[2:] IF line <> '']) AS data_lines, accepted
FROM files"""

LINES_WITH_PROBLEMS = f"""WITH {_LINES_CTE}
SELECT export_id, line_number, problem, line_text FROM checked WHERE problem IS NOT NULL"""

EXPORTED_COUNTS = f"""WITH {_LINES_CTE}
SELECT feed,
       if(feed = 'od', coalesce({_field_sql("origin")}, 'None') || ' - ' || coalesce({_field_sql("destination")}, 'None'),
          coalesce({_field_sql("name")}, 'None')) AS direction,
       category, {time_bucket_sql("start_text[1:19]::TIMESTAMP")} AS start_time, {device_id_sql("host")} AS device_id,
       sum(if(feed = 'od', split_part(count_text, '.', 1)::BIGINT, 1))::BIGINT AS vehicle_count
FROM checked WHERE problem IS NULL GROUP BY ALL"""
