-- Second-place rate per trimmed, lower-cased nationality.
WITH e AS (SELECT DISTINCT * FROM race_results)
SELECT lower(trim(d.nationality, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS nationality, count(*) AS entries,
       CAST(sum(CASE WHEN e.positionOrder = 2 THEN 1 ELSE 0 END) AS BIGINT) AS seconds,
       sum(CASE WHEN e.positionOrder = 2 THEN 1 ELSE 0 END) / count(*) AS rate
FROM e JOIN drivers d ON e.driverId = d.driverId
WHERE d.nationality IS NOT NULL GROUP BY 1
