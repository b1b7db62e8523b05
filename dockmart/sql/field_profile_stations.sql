-- field_profile_stations: per top-level key of landed station records: count, share, value types.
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
all_records AS (SELECT rec FROM recs),
entries AS (
  SELECT unnest(json_keys(rec)) AS field, rec FROM all_records WHERE json_type(rec) = 'OBJECT'
),
typed AS (
  SELECT field,
    CASE json_type(rec, '$."' || field || '"')
      WHEN 'BIGINT' THEN 'int' WHEN 'UBIGINT' THEN 'int' WHEN 'HUGEINT' THEN 'int'
      WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool'
      WHEN 'NULL' THEN 'NoneType' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict' ELSE 'str' END AS type
  FROM entries
)
SELECT field, CAST(count(*) AS BIGINT) AS records,
  (SELECT CAST(count(*) AS BIGINT) FROM all_records) AS total,
  CAST(count(*) AS DOUBLE) * CAST(100.0 AS DOUBLE) / CAST((SELECT count(*) FROM all_records) AS DOUBLE) AS pct,
  list_sort(array_agg(DISTINCT type)) AS types
FROM typed GROUP BY field
