-- row_accounting: rows through the load, from landed records to mart rows.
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
net_ids AS (
  SELECT id FROM networks
  UNION
  SELECT json_extract_string(rec, '$.id')
  FROM (SELECT unnest(json_extract(body, '$.networks[*]')) AS rec FROM network_dumps)
  WHERE json_extract_string(rec, '$.id') IS NOT NULL
),
st_keys AS (
  SELECT network_id, station_id FROM stations
  UNION
  SELECT network_id, station_id FROM keyed
),
c AS (
  SELECT (SELECT count(*) FROM recs) AS records_read,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, network_id, station_id FROM keyed)) AS records_kept,
    (SELECT count(*) FROM st_keys) AS stations,
    (SELECT count(*) FROM st_keys s WHERE NOT EXISTS (SELECT 1 FROM net_ids n WHERE n.id = s.network_id)) AS orphans,
    (SELECT count(*) FROM net_ids n WHERE NOT EXISTS (SELECT 1 FROM st_keys s WHERE s.network_id = n.id)) AS markers
)
SELECT 'records_read' AS stage, CAST(records_read AS BIGINT) AS "rows" FROM c
UNION ALL SELECT 'records_kept', CAST(records_kept AS BIGINT) FROM c
UNION ALL SELECT 'stations', CAST(stations AS BIGINT) FROM c
UNION ALL SELECT 'orphans', CAST(orphans AS BIGINT) FROM c
UNION ALL SELECT 'mart_station_rows', CAST(stations - orphans AS BIGINT) FROM c
UNION ALL SELECT 'markers', CAST(markers AS BIGINT) FROM c
UNION ALL SELECT 'mart_rows', CAST(stations - orphans + markers AS BIGINT) FROM c
