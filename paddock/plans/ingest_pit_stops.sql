-- Distinct stops that have an entry with the same race and driver.
SELECT * FROM (SELECT DISTINCT * FROM pit_stops) p
WHERE EXISTS (SELECT 1 FROM race_results e WHERE e.raceId = p.raceId AND e.driverId = p.driverId)
