-- Rows whose references point nowhere, per check.
WITH e AS (SELECT DISTINCT * FROM race_results)
SELECT 'entry_unknown_race' AS check_name, count(*) AS bad_rows FROM e WHERE raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) OR raceId IS NULL
UNION ALL SELECT 'entry_unknown_driver', count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = e.driverId)
UNION ALL SELECT 'entry_unknown_status', count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM finish_status s WHERE s.statusId = e.statusId)
UNION ALL SELECT 'stop_without_entry', count(*) FROM (SELECT DISTINCT * FROM pit_stops) p
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.raceId = p.raceId AND e.driverId = p.driverId)
UNION ALL SELECT 'standing_unknown_race', count(*) FROM constructor_standings c
  WHERE NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = c.raceId)
