-- late_station_files: station files that landed after a later run of their collector started.
SELECT * FROM (
  SELECT s.run_id, s.file_name, s.landed_at,
    (SELECT max(n.run_id) FROM network_dumps n
     WHERE n.run_id % 1000 = s.run_id % 1000 AND n.run_id > s.run_id AND n.fetched_at < s.landed_at) AS overtaken_by
  FROM station_dumps s)
WHERE overtaken_by IS NOT NULL
