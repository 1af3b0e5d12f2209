-- First five entries by (year, resultId).
SELECT * FROM (SELECT e.resultId, r.year, e.raceId, e.driverId, e.positionOrder
  FROM (SELECT DISTINCT * FROM race_results) e JOIN races r ON e.raceId = r.raceId) ORDER BY year, resultId LIMIT 5
