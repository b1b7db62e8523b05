-- station_file_report: status and record count of every *.json station file.
WITH files AS (
  SELECT run_id, file_name, body,
    regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.json$', ''), '^stations_', '') AS network_id
  FROM station_dumps
  WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.json'
),
checked AS (
  SELECT *, coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AS readable FROM files
)
SELECT run_id, file_name, network_id,
  CASE WHEN NOT readable THEN 'corrupt'
       WHEN json_type(body, '$.stations') IS NULL OR json_type(body, '$.stations') = 'NULL' THEN 'empty'
       WHEN json_type(body, '$.stations') <> 'ARRAY' AND json_extract(body, '$.stations')::VARCHAR IN ('false', '0', '0.0', '""', '{}') THEN 'empty'
       WHEN json_type(body, '$.stations') <> 'ARRAY' THEN 'corrupt'
       WHEN json_array_length(body, '$.stations') = 0 THEN 'empty'
       ELSE 'ok' END AS status,
  CAST(CASE WHEN readable AND json_type(body, '$.stations') = 'ARRAY'
            THEN json_array_length(body, '$.stations') ELSE 0 END AS BIGINT) AS records
FROM checked
