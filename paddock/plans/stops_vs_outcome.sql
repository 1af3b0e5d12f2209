-- Mean stops and stop time by season (from 2011) and {0, 2} label.
WITH e AS (SELECT DISTINCT * FROM race_results),
s AS (SELECT raceId, driverId, count(*) AS stops, sum(milliseconds) AS stop_ms
      FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId)
SELECT r.year, CAST(CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS INTEGER) AS label, count(*) AS entries,
       avg(coalesce(s.stops, 0)) AS mean_stops, avg(coalesce(s.stop_ms, 0)) AS mean_stop_ms
FROM e JOIN races r ON e.raceId = r.raceId
LEFT JOIN s ON e.raceId = s.raceId AND e.driverId = s.driverId
WHERE r.year >= 2011 GROUP BY 1, 2
