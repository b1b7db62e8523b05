-- join_with_markers
SELECT n.id, s.station_id, n.name, s.name AS station_name
FROM networks n JOIN stations s ON s.network_id = n.id
UNION ALL
SELECT n.id, NULL, n.name, NULL FROM networks n
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.network_id = n.id)
