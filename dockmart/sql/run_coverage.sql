-- run_coverage: per run, listed networks and what their station files gave.
WITH files AS (
  SELECT run_id, file_name, body,
    regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.json$', ''), '^stations_', '') AS network_id
  FROM station_dumps
  WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.json'
),
status AS (
  SELECT run_id, network_id,
    max(CASE WHEN NOT (coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT') THEN 1
             WHEN json_type(body, '$.stations') IS NULL OR json_type(body, '$.stations') = 'NULL' THEN 2
             WHEN json_type(body, '$.stations') <> 'ARRAY' AND json_extract(body, '$.stations')::VARCHAR IN ('false', '0', '0.0', '""', '{}') THEN 2
             WHEN json_type(body, '$.stations') <> 'ARRAY' THEN 1
             WHEN json_array_length(body, '$.stations') = 0 THEN 2
             ELSE 3 END) AS rank
  FROM files GROUP BY run_id, network_id
),
listed AS (
  SELECT DISTINCT run_id, json_extract_string(rec, '$.id') AS network_id
  FROM (SELECT run_id, unnest(json_extract(body, '$.networks[*]')) AS rec FROM network_dumps)
  WHERE json_extract_string(rec, '$.id') IS NOT NULL
),
joined AS (
  SELECT coalesce(l.run_id, s.run_id) AS run_id, l.network_id IS NOT NULL AS is_listed, s.rank
  FROM listed l FULL OUTER JOIN status s ON s.run_id = l.run_id AND s.network_id = l.network_id
)
SELECT run_id,
  CAST(count(*) FILTER (WHERE is_listed) AS BIGINT) AS listed,
  CAST(count(*) FILTER (WHERE is_listed AND rank = 3) AS BIGINT) AS ok,
  CAST(count(*) FILTER (WHERE is_listed AND rank = 2) AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE is_listed AND rank = 1) AS BIGINT) AS corrupt,
  CAST(count(*) FILTER (WHERE is_listed AND rank IS NULL) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE NOT is_listed) AS BIGINT) AS unlisted
FROM joined GROUP BY run_id
