-- parse_station_extra
SELECT network_id, station_id,
  (CASE WHEN json_type(extra, '$.slots') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(extra, '$.slots') AS INTEGER) IS NOT NULL THEN CAST(json_extract(extra, '$.slots') AS INTEGER) END) AS slots,
  (CASE WHEN json_type(extra, '$.ebikes') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(extra, '$.ebikes') AS INTEGER) IS NOT NULL THEN CAST(json_extract(extra, '$.ebikes') AS INTEGER) END) AS ebikes,
  (CASE WHEN json_type(extra, '$.has_ebikes') = 'BOOLEAN' THEN CAST(json_extract(extra, '$.has_ebikes') AS BOOLEAN) END) AS has_ebikes,
  CASE WHEN extra IS NULL THEN CAST([] AS VARCHAR[]) ELSE (CASE WHEN json_type(extra, '$.payment') = 'ARRAY' THEN list_transform(json_extract_string(extra, '$.payment[*]'), lambda x: trim(x, ' ')) ELSE CAST([] AS VARCHAR[]) END) END AS payment,
  (CASE WHEN json_type(extra, '$."payment-terminal"') = 'BOOLEAN' THEN CAST(json_extract(extra, '$."payment-terminal"') AS BOOLEAN) END) AS payment_terminal,
  trim(json_extract_string(extra, '$.address'), ' ') AS address,
  trim(json_extract_string(extra, '$.post_code'), ' ') AS post_code
FROM stations
