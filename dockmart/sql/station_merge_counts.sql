-- station_merge_counts: per run, keys inserted, updated, kept and duplicate records dropped.
WITH files AS (
  SELECT run_id, file_name, body,
    regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.json$', ''), '^stations_', '') AS network_id
  FROM station_dumps
  WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.json'
),
ok AS (
  SELECT * FROM files
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.stations') = 'ARRAY' AND json_array_length(body, '$.stations') > 0
),
idx AS (
  SELECT run_id, file_name, network_id, body,
    unnest(range(CAST(json_array_length(body, '$.stations') AS BIGINT))) AS position
  FROM ok
),
recs AS (
  SELECT run_id, file_name, network_id, CAST(position AS INTEGER) AS position,
    json_extract(body, '$.stations[' || position || ']') AS rec
  FROM idx
),
keyed AS (
  SELECT run_id, file_name, position, network_id, rec,
    coalesce(json_extract_string(rec, '$.id'),
             md5(network_id || '|' || coalesce(json_extract_string(rec, '$.name'), 'None') || '|'
                 || coalesce(CAST(CAST(json_extract(rec, '$.latitude') AS DOUBLE) AS VARCHAR), 'None') || '|'
                 || coalesce(CAST(CAST(json_extract(rec, '$.longitude') AS DOUBLE) AS VARCHAR), 'None'))) AS station_id
  FROM recs
),
run_keys AS (SELECT DISTINCT run_id, network_id, station_id FROM keyed),
stored AS (SELECT DISTINCT network_id, station_id FROM stations),
per_run AS (SELECT run_id, count(*) AS n FROM keyed GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM station_dumps),
first_runs AS (SELECT network_id, station_id, min(run_id) AS first_run FROM run_keys GROUP BY ALL),
inserted AS (
  SELECT first_run AS run_id, count(*) AS n FROM first_runs f
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.network_id = f.network_id AND s.station_id = f.station_id)
  GROUP BY first_run
),
incoming AS (SELECT run_id, count(*) AS n FROM run_keys GROUP BY run_id),
base AS (
  SELECT r.run_id, coalesce(i.n, 0) AS incoming, coalesce(x.n, 0) AS inserted, coalesce(k.n, 0) AS extra
  FROM runs r LEFT JOIN incoming i ON i.run_id = r.run_id LEFT JOIN inserted x ON x.run_id = r.run_id
  LEFT JOIN per_run k ON k.run_id = r.run_id
)
SELECT run_id, CAST(incoming AS BIGINT) AS incoming, CAST(inserted AS BIGINT) AS inserted,
  CAST(incoming - inserted AS BIGINT) AS updated,
  CAST((SELECT count(*) FROM stored)
       + coalesce(sum(inserted) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
       - (incoming - inserted) AS BIGINT) AS kept,
  CAST(extra - incoming AS BIGINT) AS duplicates
FROM base
