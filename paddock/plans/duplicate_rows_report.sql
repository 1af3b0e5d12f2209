-- Rows, distinct rows and conflicting keys per source table.
SELECT 'race_results' AS table_name, (SELECT count(*) FROM race_results) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM race_results)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT resultId FROM (SELECT DISTINCT * FROM race_results) GROUP BY resultId HAVING count(*) >= 2)) AS key_conflicts
UNION ALL
SELECT 'pit_stops' AS table_name, (SELECT count(*) FROM pit_stops) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId, stop HAVING count(*) >= 2)) AS key_conflicts
UNION ALL
SELECT 'constructor_standings' AS table_name, (SELECT count(*) FROM constructor_standings) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM constructor_standings)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT raceId, constructorId FROM (SELECT DISTINCT * FROM constructor_standings) GROUP BY raceId, constructorId HAVING count(*) >= 2)) AS key_conflicts
UNION ALL
SELECT 'races' AS table_name, (SELECT count(*) FROM races) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT raceId FROM (SELECT DISTINCT * FROM races) GROUP BY raceId HAVING count(*) >= 2)) AS key_conflicts
UNION ALL
SELECT 'drivers' AS table_name, (SELECT count(*) FROM drivers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT driverId FROM (SELECT DISTINCT * FROM drivers) GROUP BY driverId HAVING count(*) >= 2)) AS key_conflicts
