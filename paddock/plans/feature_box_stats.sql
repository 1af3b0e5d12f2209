-- Box statistics of eight features by class over 1950-2010 entries with a car number.
WITH typed AS (
  SELECT resultId, raceId, driverId, constructorId, positionOrder, points, statusId,
         CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number,
         CASE WHEN regexp_full_match(milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS milliseconds,
         CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(rank AS DECIMAL(38,10))) AS BIGINT) END AS rank,
         CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed
  FROM (SELECT DISTINCT * FROM race_results)),
wins AS (
  SELECT raceId, constructorId, wins FROM constructor_standings
  QUALIFY row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) = 1),
base AS (
  SELECT CASE WHEN t.positionOrder = 2 THEN 2 ELSE 0 END AS label,
         CAST(t.points AS DOUBLE) AS points, CAST(t.milliseconds AS DOUBLE) AS milliseconds,
         CAST(t.rank AS DOUBLE) AS rank, CAST(t.constructorId AS DOUBLE) AS constructorId,
         t.fastestLapSpeed, CAST(t.statusId AS DOUBLE) AS statusId,
         CAST(coalesce(w.wins, 0) AS DOUBLE) AS constructor_wins,
         CAST(r.year - year(d.dob) AS DOUBLE) AS age
  FROM typed t
  JOIN races r ON r.raceId = t.raceId
  LEFT JOIN wins w ON w.raceId = t.raceId AND w.constructorId = t.constructorId
  LEFT JOIN drivers d ON d.driverId = t.driverId
  WHERE t.number IS NOT NULL AND r.year BETWEEN 1950 AND 2010),
long AS (
  UNPIVOT base ON points, milliseconds, rank, constructorId, fastestLapSpeed, statusId, constructor_wins, age
  INTO NAME feature VALUE value),
q AS (
  SELECT feature, label, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature, label)
SELECT q.feature, q.label, q.n, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long l ON l.feature = q.feature AND l.label = q.label
GROUP BY q.feature, q.label, q.n, q.q1, q.median, q.q3
