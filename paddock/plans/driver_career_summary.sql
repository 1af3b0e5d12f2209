-- Per driver: entries, second places, wins, points, first and last season.
WITH e AS (SELECT DISTINCT * FROM race_results),
agg AS (
  SELECT e.driverId, count(*) AS entries,
         CAST(sum(CASE WHEN e.positionOrder = 2 THEN 1 ELSE 0 END) AS BIGINT) AS seconds,
         CAST(sum(CASE WHEN e.positionOrder = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         sum(e.points) AS points, min(r.year) AS first_year, max(r.year) AS last_year
  FROM e LEFT JOIN races r ON e.raceId = r.raceId
  GROUP BY e.driverId)
SELECT agg.driverId, d.surname, entries, seconds, wins, points, first_year, last_year
FROM agg LEFT JOIN drivers d ON agg.driverId = d.driverId
