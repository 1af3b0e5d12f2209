-- 0-based code of each nationality seen among entries, in code-point order.
SELECT nationality, CAST(row_number() OVER (ORDER BY nationality) - 1 AS INTEGER) AS code FROM (
  SELECT DISTINCT d.nationality FROM (SELECT DISTINCT * FROM race_results) e
  JOIN drivers d ON e.driverId = d.driverId WHERE d.nationality IS NOT NULL)
