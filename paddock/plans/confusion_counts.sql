-- Confusion counts of the grid-slot-2 rule on 2011-2017 entries.
WITH p AS (
  SELECT CAST(CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS INTEGER) AS actual,
         CAST(CASE WHEN e.grid = 2 THEN 2 ELSE 0 END AS INTEGER) AS predicted
  FROM (SELECT DISTINCT * FROM race_results) e JOIN races r ON e.raceId = r.raceId
  WHERE r.year BETWEEN 2011 AND 2017)
SELECT actual, predicted, count(*) AS count FROM p GROUP BY 1, 2
