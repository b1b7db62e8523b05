-- create_tables_if_absent: both tables already hold the stored rows, so neither is created.
SELECT 'networks' AS table_name, false AS created, CAST(count(*) AS BIGINT) AS "rows" FROM networks
UNION ALL
SELECT 'stations', false, CAST(count(*) AS BIGINT) FROM stations
