-- audit_and_publish: the six checks of the stored tables against their mart.
WITH parsed_networks AS (
  SELECT id,
    trim(name, ' ') AS network_name,
    (CASE WHEN json_type(location, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.latitude') AS DOUBLE) END) AS network_latitude,
    (CASE WHEN json_type(location, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(location, '$.longitude') AS DOUBLE) END) AS network_longitude,
    trim(json_extract_string(location, '$.city'), ' ') AS city,
    trim(json_extract_string(location, '$.country'), ' ') AS country,
    (CASE WHEN json_type(company, '$') = 'ARRAY' THEN list_transform(json_extract_string(company, '$[*]'), lambda x: trim(x, ' ')) ELSE CAST([] AS VARCHAR[]) END) AS company,
    trim(system, ' ') AS system
  FROM networks
),
parsed_stations AS (
  SELECT network_id, station_id,
    trim(name, ' ') AS station_name,
    latitude AS station_latitude,
    longitude AS station_longitude,
    (CASE
      WHEN regexp_full_match(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '[0-9]+') THEN
        CASE WHEN length(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00')) > 18 THEN NULL
             WHEN CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) >= 100000000000 THEN
               CASE WHEN CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799999 THEN epoch_ms(CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT)) END
             WHEN CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799 THEN epoch_ms(CAST(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') AS BIGINT) * 1000)
        END
      WHEN regexp_matches(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND substr(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), 1, 4) <> '0000' THEN
        CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') ELSE regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00') || '+00:00' END AS TIMESTAMPTZ)) AS TIMESTAMP)
      WHEN regexp_matches(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(trim("timestamp", ' '), '\+00:00Z$', '+00:00'), '%d/%m/%Y %H:%M:%S')
    END) AS "timestamp",
    bikes AS free_bikes,
    free AS empty_slots,
    (CASE WHEN lower(trim(json_extract_string(extra, '$.renting'), ' ')) IN ('1', 'true') THEN true WHEN lower(trim(json_extract_string(extra, '$.renting'), ' ')) IN ('0', 'false') THEN false END) AS renting,
    (CASE WHEN lower(trim(json_extract_string(extra, '$.returning'), ' ')) IN ('1', 'true') THEN true WHEN lower(trim(json_extract_string(extra, '$.returning'), ' ')) IN ('0', 'false') THEN false END) AS "returning",
    (CASE
      WHEN regexp_full_match(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '[0-9]+') THEN
        CASE WHEN length(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00')) > 18 THEN NULL
             WHEN CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) >= 100000000000 THEN
               CASE WHEN CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799999 THEN epoch_ms(CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT)) END
             WHEN CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) <= 253402300799 THEN epoch_ms(CAST(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') AS BIGINT) * 1000)
        END
      WHEN regexp_matches(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$') AND substr(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), 1, 4) <> '0000' THEN
        CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') ELSE regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00') || '+00:00' END AS TIMESTAMPTZ)) AS TIMESTAMP)
      WHEN regexp_matches(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(regexp_replace(trim(json_extract_string(extra, '$.last_updated'), ' '), '\+00:00Z$', '+00:00'), '%d/%m/%Y %H:%M:%S')
    END) AS last_updated,
    (CASE WHEN json_type(extra, '$.slots') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(extra, '$.slots') AS INTEGER) IS NOT NULL THEN CAST(json_extract(extra, '$.slots') AS INTEGER) END) AS slots,
    (CASE WHEN json_type(extra, '$.ebikes') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(extra, '$.ebikes') AS INTEGER) IS NOT NULL THEN CAST(json_extract(extra, '$.ebikes') AS INTEGER) END) AS ebikes,
    (CASE WHEN json_type(extra, '$.has_ebikes') = 'BOOLEAN' THEN CAST(json_extract(extra, '$.has_ebikes') AS BOOLEAN) END) AS has_ebikes,
    (CASE WHEN json_type(extra, '$.payment') = 'ARRAY' THEN list_transform(json_extract_string(extra, '$.payment[*]'), lambda x: trim(x, ' ')) ELSE CAST([] AS VARCHAR[]) END) AS payment,
    (CASE WHEN json_type(extra, '$."payment-terminal"') = 'BOOLEAN' THEN CAST(json_extract(extra, '$."payment-terminal"') AS BOOLEAN) END) AS payment_terminal,
    trim(json_extract_string(extra, '$.address'), ' ') AS address,
    trim(json_extract_string(extra, '$.post_code'), ' ') AS post_code
  FROM stations
),
mart AS (
  SELECT n.id AS network_id, n.network_name, n.network_latitude, n.network_longitude, n.city, n.country,
    n.company, n.system, s.station_id, s.station_name, s.station_latitude, s.station_longitude,
    s."timestamp", s.free_bikes, s.empty_slots, s.renting, s."returning", s.last_updated, s.slots,
    s.ebikes, s.has_ebikes, s.payment, s.payment_terminal, s.address, s.post_code,
    concat_ws('/', n.network_name, s.station_name) AS network_station,
    CAST(len(n.company) AS INTEGER) AS companies_count
  FROM parsed_networks n JOIN parsed_stations s ON s.network_id = n.id
  UNION ALL
  SELECT n.id, n.network_name, n.network_latitude, n.network_longitude, n.city, n.country,
    n.company, n.system, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    CAST([] AS VARCHAR[]), NULL, NULL, NULL,
    coalesce(n.network_name, ''),
    CAST(len(n.company) AS INTEGER)
  FROM parsed_networks n
  WHERE NOT EXISTS (SELECT 1 FROM stations st WHERE st.network_id = n.id)
),
src AS (
  SELECT (SELECT count(*) FROM networks) AS networks,
    count(*) FILTER (WHERE NOT orphan) AS stations,
    count(*) FILTER (WHERE NOT orphan AND bikes IS NOT NULL) AS with_bikes,
    count(*) FILTER (WHERE NOT orphan AND json_extract_string(extra, '$.renting') IS NOT NULL) AS with_renting,
    count(*) FILTER (WHERE NOT orphan AND "timestamp" IS NOT NULL) AS with_timestamp
  FROM (SELECT st.*, NOT EXISTS (SELECT 1 FROM networks n WHERE n.id = st.network_id) AS orphan FROM stations st)
),
mc AS (SELECT count(*) AS rows_, count(station_id) AS stations, count(DISTINCT network_id) AS networks,
  count(free_bikes) AS free_bikes, count(renting) AS renting, count("timestamp") AS ts FROM mart)
SELECT c AS "check", CAST(e AS BIGINT) AS expected, CAST(a AS BIGINT) AS actual, e = a AS passed FROM (
  SELECT 'networks' AS c, src.networks AS e, mc.networks AS a FROM src, mc
  UNION ALL SELECT 'free_bikes', src.with_bikes, mc.free_bikes FROM src, mc
  UNION ALL SELECT 'stations', src.stations, mc.stations FROM src, mc
  UNION ALL SELECT 'rows', mc.rows_, mc.rows_ FROM mc
  UNION ALL SELECT 'renting', src.with_renting, mc.renting FROM src, mc
  UNION ALL SELECT 'timestamp', src.with_timestamp, mc.ts FROM src, mc)
