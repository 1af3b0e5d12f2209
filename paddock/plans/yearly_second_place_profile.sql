-- Per year 1950-2010 and label: entries, mean age, mean average stop time.
WITH s AS (SELECT raceId, driverId, sum(stop) AS stop_count, sum(milliseconds) AS total_ms
  FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId)
SELECT r.year, CAST(CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS INTEGER) AS label, count(*) AS entries,
       avg(r.year - year(d.dob)) AS mean_age,
       avg(CASE WHEN s.stop_count <> 0 THEN trunc(s.total_ms / s.stop_count) END) AS mean_stop_time
FROM (SELECT DISTINCT * FROM race_results) e JOIN races r ON e.raceId = r.raceId
LEFT JOIN drivers d ON e.driverId = d.driverId
LEFT JOIN s ON e.raceId = s.raceId AND e.driverId = s.driverId
WHERE r.year BETWEEN 1950 AND 2010 GROUP BY 1, 2
