-- network_merge_counts: per run, ids inserted, updated, kept and records rejected for no id.
WITH records AS (
  SELECT run_id, json_extract_string(rec, '$.id') AS id
  FROM (SELECT run_id, unnest(json_extract(body, '$.networks[*]')) AS rec FROM network_dumps)
),
run_keys AS (SELECT DISTINCT run_id, id FROM records WHERE id IS NOT NULL),
stored AS (SELECT DISTINCT id FROM networks),
per_run AS (SELECT run_id, count(*) FILTER (WHERE id IS NULL) AS n FROM records GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM network_dumps),
first_runs AS (SELECT id, min(run_id) AS first_run FROM run_keys GROUP BY ALL),
inserted AS (
  SELECT first_run AS run_id, count(*) AS n FROM first_runs f
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = f.id)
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
  CAST(extra AS BIGINT) AS rejected
FROM base
