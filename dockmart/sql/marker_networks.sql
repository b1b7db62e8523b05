-- marker_networks
SELECT id, trim(name, ' ') AS name, trim(json_extract_string(location, '$.country'), ' ') AS country
FROM networks n WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.network_id = n.id)
