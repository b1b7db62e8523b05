-- source_counts
WITH s AS (
  SELECT st.*, NOT EXISTS (SELECT 1 FROM networks n WHERE n.id = st.network_id) AS orphan,
    json_extract_string(extra, '$.renting') IS NOT NULL AS has_renting
  FROM stations st
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM networks) AS networks,
  CAST(count(*) AS BIGINT) AS stations,
  CAST(count(*) FILTER (WHERE bikes IS NOT NULL) AS BIGINT) AS with_bikes,
  CAST(count(*) FILTER (WHERE has_renting) AS BIGINT) AS with_renting,
  CAST(count(*) FILTER (WHERE "timestamp" IS NOT NULL) AS BIGINT) AS with_timestamp,
  CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_stations,
  CAST(count(*) FILTER (WHERE orphan AND bikes IS NOT NULL) AS BIGINT) AS orphan_with_bikes,
  CAST(count(*) FILTER (WHERE orphan AND has_renting) AS BIGINT) AS orphan_with_renting,
  CAST(count(*) FILTER (WHERE orphan AND "timestamp" IS NOT NULL) AS BIGINT) AS orphan_with_timestamp
FROM s
