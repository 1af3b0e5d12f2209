-- Entries per nationality as stored, most frequent first.
SELECT d.nationality, count(*) AS count
FROM (SELECT DISTINCT * FROM race_results) e JOIN drivers d ON e.driverId = d.driverId
WHERE d.nationality IS NOT NULL GROUP BY 1 ORDER BY count DESC, nationality
