-- {0, 2} label, race year and driver age per entry.
SELECT e.resultId, CAST(CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS INTEGER) AS label, r.year,
       r.year - year(d.dob) AS age
FROM (SELECT DISTINCT * FROM race_results) e
LEFT JOIN races r ON e.raceId = r.raceId LEFT JOIN drivers d ON e.driverId = d.driverId
