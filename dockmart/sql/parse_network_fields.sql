-- parse_network_fields
SELECT id, trim(name, ' ') AS name,
  (CASE WHEN json_type(location, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.latitude') AS DOUBLE) END) AS latitude,
  (CASE WHEN json_type(location, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.longitude') AS DOUBLE) END) AS longitude,
  trim(json_extract_string(location, '$.city'), ' ') AS city,
  trim(json_extract_string(location, '$.country'), ' ') AS country,
  trim(system, ' ') AS system,
  (CASE WHEN json_type(company, '$') = 'ARRAY' THEN list_transform(json_extract_string(company, '$[*]'), lambda x: trim(x, ' ')) ELSE CAST([] AS VARCHAR[]) END) AS company,
  CAST(len((CASE WHEN json_type(company, '$') = 'ARRAY' THEN list_transform(json_extract_string(company, '$[*]'), lambda x: trim(x, ' ')) ELSE CAST([] AS VARCHAR[]) END)) AS INTEGER) AS companies_count
FROM networks
