-- duplicate_network_records: ids listed more than once in a run's directory.
WITH idx AS (
  SELECT run_id, body, unnest(range(CAST(json_array_length(body, '$.networks') AS BIGINT))) AS position
  FROM network_dumps
),
recs AS (
  SELECT run_id, position, json_extract(body, '$.networks[' || position || ']') AS rec FROM idx
)
SELECT run_id, json_extract_string(rec, '$.id') AS id, CAST(count(*) AS BIGINT) AS records,
  CAST(min(position) AS INTEGER) AS first_position,
  count(DISTINCT CAST(rec AS VARCHAR)) = 1 AS identical
FROM recs
WHERE json_extract_string(rec, '$.id') IS NOT NULL
GROUP BY run_id, json_extract_string(rec, '$.id')
HAVING count(*) > 1
