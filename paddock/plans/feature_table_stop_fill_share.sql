-- Where each season's stop values come from: own stop rows, the driver's mean, an earlier entry, or the first later one.
WITH e AS (
  SELECT resultId, raceId, driverId FROM (SELECT DISTINCT ON (resultId) * FROM race_results) WHERE regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
stops AS (
  SELECT raceId, driverId, sum(stop) AS stop_count, CASE WHEN sum(stop) <> 0 THEN sum(milliseconds) / sum(stop) END AS avg_stop_time
  FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId),
long AS (
  SELECT resultId, raceId, driverId, 'stop_count' AS column_name, stop_count IS NOT NULL AS own FROM e LEFT JOIN stops USING (raceId, driverId)
  UNION ALL
  SELECT resultId, raceId, driverId, 'avg_stop_time', avg_stop_time IS NOT NULL FROM e LEFT JOIN stops USING (raceId, driverId)),
driver AS (SELECT *, bool_or(own) OVER (PARTITION BY column_name, driverId) AS by_driver FROM long),
known AS (SELECT *, min(resultId) FILTER (WHERE by_driver) OVER (PARTITION BY column_name) AS first_known FROM driver)
SELECT r.year, column_name, count(*) AS entries, count(*) FILTER (WHERE own) / count(*) AS stop_rows,
       count(*) FILTER (WHERE by_driver AND NOT own) / count(*) AS driver_mean,
       count(*) FILTER (WHERE NOT by_driver AND coalesce(resultId > first_known, false)) / count(*) AS carried,
       count(*) FILTER (WHERE NOT by_driver AND NOT coalesce(resultId > first_known, false)) / count(*) AS leading_fill
FROM known JOIN races r USING (raceId) GROUP BY r.year, column_name
