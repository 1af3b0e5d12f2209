-- Typed entry columns as exported to CSV.
SELECT resultId AS row_id, raceId, driverId, positionOrder, points, milliseconds, fastestLapSpeed FROM (SELECT resultId, raceId, driverId, constructorId, CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number, grid,
         CASE WHEN regexp_full_match(position, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(position AS DECIMAL(38,10))) AS BIGINT) END AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
         NULLIF(time, '\N') AS time, CASE WHEN regexp_full_match(milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS milliseconds, CASE WHEN regexp_full_match(fastestLap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(fastestLap AS DECIMAL(38,10))) AS BIGINT) END AS fastestLap,
         CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(rank AS DECIMAL(38,10))) AS BIGINT) END AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime,
         CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed, statusId
  FROM (SELECT DISTINCT * FROM race_results))
