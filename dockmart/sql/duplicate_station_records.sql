-- duplicate_station_records: station keys repeated within a run, and whether the copies agree.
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
)
SELECT run_id, network_id, station_id, CAST(count(*) AS BIGINT) AS records,
  count(DISTINCT CAST(rec AS VARCHAR)) = 1 AS identical
FROM keyed GROUP BY run_id, network_id, station_id HAVING count(*) > 1
