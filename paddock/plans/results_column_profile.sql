-- Type and non-null count of each typed race_results column, in file order.
WITH t AS (SELECT resultId, raceId, driverId, constructorId, CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number, grid,
         CASE WHEN regexp_full_match(position, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(position AS DECIMAL(38,10))) AS BIGINT) END AS position, positionText, positionOrder, points, laps,
         time, CASE WHEN regexp_full_match(milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS milliseconds, CASE WHEN regexp_full_match(fastestLap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(fastestLap AS DECIMAL(38,10))) AS BIGINT) END AS fastestLap,
         CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(rank AS DECIMAL(38,10))) AS BIGINT) END AS rank, fastestLapTime,
         CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed, statusId
  FROM (SELECT DISTINCT * FROM race_results))
SELECT column_name, data_type, non_null, nulls FROM (
  SELECT 0 AS pos, 'resultId' AS column_name, 'bigint' AS data_type, count(resultId) AS non_null, count(*) - count(resultId) AS nulls FROM t
UNION ALL
  SELECT 1 AS pos, 'raceId' AS column_name, 'bigint' AS data_type, count(raceId) AS non_null, count(*) - count(raceId) AS nulls FROM t
UNION ALL
  SELECT 2 AS pos, 'driverId' AS column_name, 'bigint' AS data_type, count(driverId) AS non_null, count(*) - count(driverId) AS nulls FROM t
UNION ALL
  SELECT 3 AS pos, 'constructorId' AS column_name, 'bigint' AS data_type, count(constructorId) AS non_null, count(*) - count(constructorId) AS nulls FROM t
UNION ALL
  SELECT 4 AS pos, 'number' AS column_name, 'bigint' AS data_type, count(number) AS non_null, count(*) - count(number) AS nulls FROM t
UNION ALL
  SELECT 5 AS pos, 'grid' AS column_name, 'bigint' AS data_type, count(grid) AS non_null, count(*) - count(grid) AS nulls FROM t
UNION ALL
  SELECT 6 AS pos, 'position' AS column_name, 'bigint' AS data_type, count(position) AS non_null, count(*) - count(position) AS nulls FROM t
UNION ALL
  SELECT 7 AS pos, 'positionText' AS column_name, 'string' AS data_type, count(positionText) AS non_null, count(*) - count(positionText) AS nulls FROM t
UNION ALL
  SELECT 8 AS pos, 'positionOrder' AS column_name, 'bigint' AS data_type, count(positionOrder) AS non_null, count(*) - count(positionOrder) AS nulls FROM t
UNION ALL
  SELECT 9 AS pos, 'points' AS column_name, 'double' AS data_type, count(points) AS non_null, count(*) - count(points) AS nulls FROM t
UNION ALL
  SELECT 10 AS pos, 'laps' AS column_name, 'bigint' AS data_type, count(laps) AS non_null, count(*) - count(laps) AS nulls FROM t
UNION ALL
  SELECT 11 AS pos, 'time' AS column_name, 'string' AS data_type, count(time) AS non_null, count(*) - count(time) AS nulls FROM t
UNION ALL
  SELECT 12 AS pos, 'milliseconds' AS column_name, 'bigint' AS data_type, count(milliseconds) AS non_null, count(*) - count(milliseconds) AS nulls FROM t
UNION ALL
  SELECT 13 AS pos, 'fastestLap' AS column_name, 'bigint' AS data_type, count(fastestLap) AS non_null, count(*) - count(fastestLap) AS nulls FROM t
UNION ALL
  SELECT 14 AS pos, 'rank' AS column_name, 'bigint' AS data_type, count(rank) AS non_null, count(*) - count(rank) AS nulls FROM t
UNION ALL
  SELECT 15 AS pos, 'fastestLapTime' AS column_name, 'string' AS data_type, count(fastestLapTime) AS non_null, count(*) - count(fastestLapTime) AS nulls FROM t
UNION ALL
  SELECT 16 AS pos, 'fastestLapSpeed' AS column_name, 'double' AS data_type, count(fastestLapSpeed) AS non_null, count(*) - count(fastestLapSpeed) AS nulls FROM t
UNION ALL
  SELECT 17 AS pos, 'statusId' AS column_name, 'bigint' AS data_type, count(statusId) AS non_null, count(*) - count(statusId) AS nulls FROM t
) ORDER BY pos
