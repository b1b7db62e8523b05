-- reject_null_network_ids: per run, directory records, those without an id, and the rest.
WITH records AS (
  SELECT run_id, unnest(json_extract(body, '$.networks[*]')) AS rec FROM network_dumps
),
per_run AS (
  SELECT run_id, count(*) AS records,
    count(*) FILTER (WHERE json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL') AS rejected
  FROM records GROUP BY run_id
)
SELECT d.run_id, CAST(coalesce(p.records, 0) AS BIGINT) AS records,
  CAST(coalesce(p.rejected, 0) AS BIGINT) AS rejected,
  CAST(coalesce(p.records, 0) - coalesce(p.rejected, 0) AS BIGINT) AS kept
FROM (SELECT DISTINCT run_id FROM network_dumps) d LEFT JOIN per_run p ON p.run_id = d.run_id
