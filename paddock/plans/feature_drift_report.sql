-- Gaps, means and largest distance between the distributions of unfilled features, 1950-2010 against 2011-2017.
WITH e AS (
  SELECT raceId, driverId, constructorId, grid, points, laps,
         CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number,
         CASE WHEN regexp_full_match(milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS milliseconds,
         CASE WHEN regexp_full_match(fastestLap, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(fastestLap AS DECIMAL(38,10))) AS BIGINT) END AS fastestLap,
         CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(rank AS DECIMAL(38,10))) AS BIGINT) END AS rank,
         CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed
  FROM (SELECT DISTINCT ON (resultId) * FROM race_results)),
stops AS (
  SELECT raceId, driverId, sum(stop) AS stop_count, CASE WHEN sum(stop) <> 0 THEN sum(milliseconds) // sum(stop) END AS avg_stop_time
  FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId),
wins AS (SELECT raceId, constructorId, max_by(wins, constructorStandingsId) AS constructor_wins FROM constructor_standings GROUP BY raceId, constructorId),
wide AS (
  SELECT r.year <= 2010 AS train, grid::DOUBLE AS grid, points::DOUBLE AS points, laps::DOUBLE AS laps, milliseconds::DOUBLE AS milliseconds,
         fastestLap::DOUBLE AS fastestLap, rank::DOUBLE AS rank, fastestLapSpeed, stop_count::DOUBLE AS stop_count,
         avg_stop_time::DOUBLE AS avg_stop_time, constructor_wins::DOUBLE AS constructor_wins, (r.year - year(d.dob))::DOUBLE AS age
  FROM e JOIN races r USING (raceId) LEFT JOIN stops USING (raceId, driverId) LEFT JOIN wins USING (raceId, constructorId)
  LEFT JOIN drivers d ON d.driverId = e.driverId
  WHERE e.number IS NOT NULL AND r.year BETWEEN 1950 AND 2017),
long AS (
  SELECT train, feature, value FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (
    grid, points, laps, milliseconds, fastestLap, rank, fastestLapSpeed, stop_count, avg_stop_time, constructor_wins, age))),
stats AS (
  SELECT feature, count(*) FILTER (WHERE train AND value IS NULL) / count(*) FILTER (WHERE train) AS train_gaps,
         count(*) FILTER (WHERE NOT train AND value IS NULL) / count(*) FILTER (WHERE NOT train) AS test_gaps,
         avg(value) FILTER (WHERE train) AS train_mean, avg(value) FILTER (WHERE NOT train) AS test_mean,
         count(value) FILTER (WHERE train) AS a, count(value) FILTER (WHERE NOT train) AS b
  FROM long GROUP BY feature),
counts AS (SELECT feature, value, count(*) FILTER (WHERE train) AS x, count(*) FILTER (WHERE NOT train) AS y FROM long WHERE value IS NOT NULL GROUP BY ALL),
steps AS (SELECT feature, sum(x) OVER w AS x, sum(y) OVER w AS y FROM counts WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT s.feature, train_gaps, test_gaps, train_mean, test_mean, max(abs(x / nullif(a, 0) - y / nullif(b, 0))) AS distance
FROM stats s LEFT JOIN steps USING (feature) GROUP BY ALL
