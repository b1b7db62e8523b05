-- normalize_counter_aliases: bikes and docks of every landed record from their two names.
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
)
SELECT run_id, file_name, position, (CASE WHEN json_type(rec, '$.bikes') IS NOT NULL AND json_type(rec, '$.bikes') <> 'NULL' THEN (CASE WHEN json_type(rec, '$.bikes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.bikes') AS INTEGER) END) ELSE (CASE WHEN json_type(rec, '$.free_bikes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.free_bikes') AS INTEGER) END) END) AS bikes,
  (CASE WHEN json_type(rec, '$.free') IS NOT NULL AND json_type(rec, '$.free') <> 'NULL' THEN (CASE WHEN json_type(rec, '$.free') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.free') AS INTEGER) END) ELSE (CASE WHEN json_type(rec, '$.empty_slots') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.empty_slots') AS INTEGER) END) END) AS free
FROM recs
