-- parse_flags
SELECT network_id, station_id,
  json_extract_string(extra, '$.renting') AS raw_renting,
  (CASE WHEN lower(trim(json_extract_string(extra, '$.renting'), ' ')) IN ('1', 'true') THEN true WHEN lower(trim(json_extract_string(extra, '$.renting'), ' ')) IN ('0', 'false') THEN false END) AS renting,
  json_extract_string(extra, '$.returning') AS raw_returning,
  (CASE WHEN lower(trim(json_extract_string(extra, '$.returning'), ' ')) IN ('1', 'true') THEN true WHEN lower(trim(json_extract_string(extra, '$.returning'), ' ')) IN ('0', 'false') THEN false END) AS "returning"
FROM stations
