-- network_id_from_file_name
SELECT run_id, file_name,
  regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.json$', ''), '^stations_', '') AS network_id
FROM station_dumps WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.json'
