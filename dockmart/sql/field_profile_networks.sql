-- field_profile_networks: per top-level key of directory records: count, share, value types.
WITH all_records AS (SELECT unnest(json_extract(body, '$.networks[*]')) AS rec FROM network_dumps),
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
