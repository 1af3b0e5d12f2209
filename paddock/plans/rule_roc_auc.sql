-- ROC area of the grid-slot-2 rule's hard labels.
WITH p AS (
  SELECT CAST(CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS INTEGER) AS actual,
         CAST(CASE WHEN e.grid = 2 THEN 2 ELSE 0 END AS INTEGER) AS predicted
  FROM (SELECT DISTINCT * FROM race_results) e JOIN races r ON e.raceId = r.raceId
  WHERE r.year BETWEEN 2011 AND 2017),
c AS (SELECT sum(CASE WHEN actual = 2 AND predicted = 2 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN actual = 2 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN actual <> 2 AND predicted <> 2 THEN 1 ELSE 0 END) AS tn, sum(CASE WHEN actual <> 2 THEN 1 ELSE 0 END) AS neg FROM p)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN (tp / pos + tn / neg) / 2 END AS roc_auc FROM c
