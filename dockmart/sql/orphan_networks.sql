-- orphan_networks
SELECT network_id, CAST(count(*) AS BIGINT) AS stations, CAST(count(bikes) AS BIGINT) AS with_bikes,
  CAST(sum(bikes) AS BIGINT) AS bikes
FROM stations s WHERE NOT EXISTS (SELECT 1 FROM networks n WHERE n.id = s.network_id)
GROUP BY network_id
