-- extra_field_text
SELECT network_id, station_id, json_extract_string(extra, '$.renting') AS value FROM stations
