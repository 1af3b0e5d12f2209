-- Precision, recall, F-score and support of the grid-slot-2 rule.
WITH p AS (
  SELECT CAST(CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS INTEGER) AS actual,
         CAST(CASE WHEN e.grid = 2 THEN 2 ELSE 0 END AS INTEGER) AS predicted
  FROM (SELECT DISTINCT * FROM race_results) e JOIN races r ON e.raceId = r.raceId
  WHERE r.year BETWEEN 2011 AND 2017),
k AS (SELECT * FROM (VALUES (0), (2)) t(cls)),
per AS (
  SELECT CAST(k.cls AS VARCHAR) AS class_name,
         CASE WHEN sum(CASE WHEN p.predicted = k.cls THEN 1 ELSE 0 END) = 0 THEN 0.0
              ELSE sum(CASE WHEN p.predicted = k.cls AND p.actual = k.cls THEN 1 ELSE 0 END) / sum(CASE WHEN p.predicted = k.cls THEN 1 ELSE 0 END) END AS precision,
         CASE WHEN sum(CASE WHEN p.actual = k.cls THEN 1 ELSE 0 END) = 0 THEN 0.0
              ELSE sum(CASE WHEN p.predicted = k.cls AND p.actual = k.cls THEN 1 ELSE 0 END) / sum(CASE WHEN p.actual = k.cls THEN 1 ELSE 0 END) END AS recall,
         CAST(sum(CASE WHEN p.actual = k.cls THEN 1 ELSE 0 END) AS BIGINT) AS support
  FROM k CROSS JOIN p GROUP BY k.cls),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f_score FROM per),
a AS (SELECT sum(CASE WHEN actual = predicted THEN 1 ELSE 0 END) / count(*) AS acc, count(*) AS n FROM p)
SELECT class_name, precision, recall, f_score, support FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM a
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f_score), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f_score * support) / sum(support), sum(support) FROM f
