-- Entries with a smaller-id entry from a later race date.
WITH j AS (SELECT e.resultId, e.raceId, r.date
           FROM (SELECT DISTINCT resultId, raceId FROM race_results) e JOIN races r ON e.raceId = r.raceId)
SELECT resultId, raceId, date FROM (
  SELECT *, max(date) OVER (ORDER BY resultId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM j) WHERE before > date
