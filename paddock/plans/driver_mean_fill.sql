-- Stop count and average stop time with gaps filled by the driver's mean.
WITH t AS (SELECT resultId, raceId, driverId, constructorId, CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number, grid,
         CASE WHEN regexp_full_match(position, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(position AS DECIMAL(38,10))) AS BIGINT) END AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
         NULLIF(time, '\N') AS time, CASE WHEN regexp_full_match(milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS milliseconds, CASE WHEN regexp_full_match(fastestLap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(fastestLap AS DECIMAL(38,10))) AS BIGINT) END AS fastestLap,
         CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(rank AS DECIMAL(38,10))) AS BIGINT) END AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime,
         CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed, statusId
  FROM (SELECT DISTINCT * FROM race_results)),
s AS (SELECT raceId, driverId, sum(stop) AS stop_count, sum(milliseconds) AS total_ms
  FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId),
b AS (SELECT t.resultId, t.driverId, CAST(s.stop_count AS DOUBLE) AS stop_count,
             CAST(CASE WHEN s.stop_count <> 0 THEN trunc(s.total_ms / s.stop_count) END AS DOUBLE) AS avg_stop_time
      FROM t LEFT JOIN s ON t.raceId = s.raceId AND t.driverId = s.driverId WHERE t.number IS NOT NULL),
m AS (SELECT resultId, driverId,
             coalesce(stop_count, avg(stop_count) OVER (PARTITION BY driverId)) AS stop_count,
             coalesce(avg_stop_time, avg(avg_stop_time) OVER (PARTITION BY driverId)) AS avg_stop_time FROM b)
SELECT resultId, driverId, stop_count, avg_stop_time FROM m
