-- Rows as stored and columns of each source table.
SELECT 'race_results' AS table_name, count(*) AS rows, CAST(18 AS INTEGER) AS columns FROM race_results
UNION ALL
SELECT 'pit_stops' AS table_name, count(*) AS rows, CAST(7 AS INTEGER) AS columns FROM pit_stops
UNION ALL
SELECT 'constructor_standings' AS table_name, count(*) AS rows, CAST(7 AS INTEGER) AS columns FROM constructor_standings
UNION ALL
SELECT 'races' AS table_name, count(*) AS rows, CAST(8 AS INTEGER) AS columns FROM races
UNION ALL
SELECT 'drivers' AS table_name, count(*) AS rows, CAST(9 AS INTEGER) AS columns FROM drivers
UNION ALL
SELECT 'finish_status' AS table_name, count(*) AS rows, CAST(2 AS INTEGER) AS columns FROM finish_status
