-- Share of pairs of a second place and another entry in which the second place has the larger value, per feature.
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
counts AS (SELECT feature, value, count(*) FILTER (WHERE label = 2) AS s, count(*) FILTER (WHERE label = 0) AS o FROM long GROUP BY feature, value),
below AS (SELECT *, coalesce(sum(o) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower FROM counts),
areas AS (SELECT feature, sum(s) AS seconds, sum(o) AS others, sum(s * (lower + o / 2)) / nullif(sum(s) * sum(o), 0) AS roc_area FROM below GROUP BY feature),
names AS (SELECT unnest(['points', 'milliseconds', 'rank', 'constructorId', 'fastestLapSpeed', 'statusId', 'constructor_wins', 'age']) AS feature)
SELECT feature, coalesce(seconds, 0)::BIGINT AS seconds, coalesce(others, 0)::BIGINT AS others, roc_area::DOUBLE AS roc_area
FROM names LEFT JOIN areas USING (feature)
