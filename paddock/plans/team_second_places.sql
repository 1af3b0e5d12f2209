-- Entries and second places per season and team.
WITH e AS (SELECT DISTINCT * FROM race_results)
SELECT r.year, e.constructorId, count(*) AS entries,
       CAST(sum(CASE WHEN e.positionOrder = 2 THEN 1 ELSE 0 END) AS BIGINT) AS seconds
FROM e JOIN races r ON e.raceId = r.raceId GROUP BY 1, 2
