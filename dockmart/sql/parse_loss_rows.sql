-- parse_loss_rows: raw values of known stations that did not parse.
WITH known AS (
  SELECT * FROM stations st WHERE EXISTS (SELECT 1 FROM networks n WHERE n.id = st.network_id)
)
SELECT network_id, station_id, 'renting' AS field, json_extract_string(extra, '$.renting') AS raw FROM known
  WHERE json_extract_string(extra, '$.renting') IS NOT NULL AND (CASE WHEN lower(trim(json_extract_string(extra, '$.renting'), ' ')) IN ('1', 'true') THEN true WHEN lower(trim(json_extract_string(extra, '$.renting'), ' ')) IN ('0', 'false') THEN false END) IS NULL
UNION ALL
SELECT network_id, station_id, 'returning', json_extract_string(extra, '$.returning') FROM known
  WHERE json_extract_string(extra, '$.returning') IS NOT NULL AND (CASE WHEN lower(trim(json_extract_string(extra, '$.returning'), ' ')) IN ('1', 'true') THEN true WHEN lower(trim(json_extract_string(extra, '$.returning'), ' ')) IN ('0', 'false') THEN false END) IS NULL
UNION ALL
SELECT network_id, station_id, 'timestamp', "timestamp" FROM known
  WHERE "timestamp" IS NOT NULL AND (CASE
      WHEN regexp_full_match(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '[0-9]+') THEN
        CASE WHEN length(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00')) > 18 THEN NULL
             WHEN CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) >= 100000000000 THEN
               CASE WHEN CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799999 THEN epoch_ms(CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT)) END
             WHEN CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799 THEN epoch_ms(CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) * 1000)
        END
      WHEN regexp_matches(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND substr(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), 1, 4) <> '0000' THEN
        CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') ELSE regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') || '+00:00' END AS TIMESTAMPTZ)) AS TIMESTAMP)
      WHEN regexp_matches(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '%d/%m/%Y %H:%M:%S')
    END) IS NULL
UNION ALL
SELECT network_id, station_id, 'last_updated', json_extract_string(extra, '$.last_updated') FROM known
  WHERE json_extract_string(extra, '$.last_updated') IS NOT NULL AND (CASE
      WHEN regexp_full_match(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '[0-9]+') THEN
        CASE WHEN length(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00')) > 18 THEN NULL
             WHEN CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) >= 100000000000 THEN
               CASE WHEN CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799999 THEN epoch_ms(CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT)) END
             WHEN CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799 THEN epoch_ms(CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) * 1000)
        END
      WHEN regexp_matches(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND substr(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), 1, 4) <> '0000' THEN
        CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') ELSE regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') || '+00:00' END AS TIMESTAMPTZ)) AS TIMESTAMP)
      WHEN regexp_matches(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '%d/%m/%Y %H:%M:%S')
    END) IS NULL
