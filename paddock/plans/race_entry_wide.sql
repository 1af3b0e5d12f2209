-- One wide row per entry with stop summary, team wins, year, nationality and age.
WITH t AS (SELECT resultId, raceId, driverId, constructorId, CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number, grid,
         CASE WHEN regexp_full_match(position, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(position AS DECIMAL(38,10))) AS BIGINT) END AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
         NULLIF(time, '\N') AS time, CASE WHEN regexp_full_match(milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS milliseconds, CASE WHEN regexp_full_match(fastestLap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(fastestLap AS DECIMAL(38,10))) AS BIGINT) END AS fastestLap,
         CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(rank AS DECIMAL(38,10))) AS BIGINT) END AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime,
         CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed, statusId
  FROM (SELECT DISTINCT * FROM race_results)),
s AS (SELECT raceId, driverId, sum(stop) AS stop_count, sum(milliseconds) AS total_ms
  FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId),
w AS (SELECT raceId, constructorId, wins FROM (SELECT * FROM constructor_standings
  QUALIFY row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) = 1))
SELECT t.resultId, t.raceId, t.driverId, t.constructorId, t.number, t.grid, t.positionOrder, t.points, t.laps,
       t.milliseconds, t.rank, t.fastestLapSpeed, t.statusId, CAST(s.stop_count AS BIGINT) AS stop_count,
       CASE WHEN s.stop_count <> 0 THEN CAST(trunc(s.total_ms / s.stop_count) AS BIGINT) END AS avg_stop_time,
       w.wins AS constructor_wins, r.year, d.nationality, r.year - year(d.dob) AS age
FROM t LEFT JOIN s ON t.raceId = s.raceId AND t.driverId = s.driverId
LEFT JOIN w ON t.raceId = w.raceId AND t.constructorId = w.constructorId
LEFT JOIN races r ON t.raceId = r.raceId
LEFT JOIN drivers d ON t.driverId = d.driverId
