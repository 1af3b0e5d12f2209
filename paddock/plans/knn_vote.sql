-- Vote of the five nearest 1950-2010 entries on scaled features, by brute force.
WITH rows AS (SELECT * FROM (SELECT e.resultId, r.year, CAST(e.points AS DOUBLE) AS points, CAST(CASE WHEN regexp_full_match(e.milliseconds, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(e.milliseconds AS DECIMAL(38,10))) AS BIGINT) END AS DOUBLE) AS milliseconds,
         CAST(CASE WHEN regexp_full_match(e.rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(e.rank AS DECIMAL(38,10))) AS BIGINT) END AS DOUBLE) AS rank, CAST(e.constructorId AS DOUBLE) AS constructorId,
         CASE WHEN regexp_full_match(e.fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(e.fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed, CAST(e.statusId AS DOUBLE) AS statusId,
         CAST(coalesce(w.wins, 0) AS DOUBLE) AS constructor_wins, CAST(r.year - year(dr.dob) AS DOUBLE) AS age,
         CASE WHEN e.positionOrder = 2 THEN 2 ELSE 0 END AS label
  FROM (SELECT DISTINCT * FROM race_results) e
  JOIN races r ON e.raceId = r.raceId
  LEFT JOIN (SELECT raceId, constructorId, wins FROM constructor_standings
             QUALIFY row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) = 1) w
    ON e.raceId = w.raceId AND e.constructorId = w.constructorId
  LEFT JOIN drivers dr ON e.driverId = dr.driverId
  WHERE CASE WHEN regexp_full_match(e.number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(e.number AS DECIMAL(38,10))) AS BIGINT) END IS NOT NULL) WHERE points IS NOT NULL AND milliseconds IS NOT NULL AND rank IS NOT NULL AND constructorId IS NOT NULL AND fastestLapSpeed IS NOT NULL AND statusId IS NOT NULL AND constructor_wins IS NOT NULL AND age IS NOT NULL),
train AS (SELECT * FROM rows WHERE year BETWEEN 1950 AND 2010),
test AS (SELECT * FROM rows WHERE year BETWEEN 2011 AND 2017),
st AS (SELECT avg(points) AS m_points, CASE WHEN stddev_pop(points) = 0 THEN 1.0 ELSE stddev_pop(points) END AS s_points, avg(milliseconds) AS m_milliseconds, CASE WHEN stddev_pop(milliseconds) = 0 THEN 1.0 ELSE stddev_pop(milliseconds) END AS s_milliseconds, avg(rank) AS m_rank, CASE WHEN stddev_pop(rank) = 0 THEN 1.0 ELSE stddev_pop(rank) END AS s_rank, avg(constructorId) AS m_constructorId, CASE WHEN stddev_pop(constructorId) = 0 THEN 1.0 ELSE stddev_pop(constructorId) END AS s_constructorId, avg(fastestLapSpeed) AS m_fastestLapSpeed, CASE WHEN stddev_pop(fastestLapSpeed) = 0 THEN 1.0 ELSE stddev_pop(fastestLapSpeed) END AS s_fastestLapSpeed, avg(statusId) AS m_statusId, CASE WHEN stddev_pop(statusId) = 0 THEN 1.0 ELSE stddev_pop(statusId) END AS s_statusId, avg(constructor_wins) AS m_constructor_wins, CASE WHEN stddev_pop(constructor_wins) = 0 THEN 1.0 ELSE stddev_pop(constructor_wins) END AS s_constructor_wins, avg(age) AS m_age, CASE WHEN stddev_pop(age) = 0 THEN 1.0 ELSE stddev_pop(age) END AS s_age FROM train),
tr AS (SELECT resultId, label, (points - m_points) / s_points AS points, (milliseconds - m_milliseconds) / s_milliseconds AS milliseconds, (rank - m_rank) / s_rank AS rank, (constructorId - m_constructorId) / s_constructorId AS constructorId, (fastestLapSpeed - m_fastestLapSpeed) / s_fastestLapSpeed AS fastestLapSpeed, (statusId - m_statusId) / s_statusId AS statusId, (constructor_wins - m_constructor_wins) / s_constructor_wins AS constructor_wins, (age - m_age) / s_age AS age FROM train, st),
te AS (SELECT resultId, label, (points - m_points) / s_points AS points, (milliseconds - m_milliseconds) / s_milliseconds AS milliseconds, (rank - m_rank) / s_rank AS rank, (constructorId - m_constructorId) / s_constructorId AS constructorId, (fastestLapSpeed - m_fastestLapSpeed) / s_fastestLapSpeed AS fastestLapSpeed, (statusId - m_statusId) / s_statusId AS statusId, (constructor_wins - m_constructor_wins) / s_constructor_wins AS constructor_wins, (age - m_age) / s_age AS age FROM test, st),
nn AS (
  SELECT q.resultId AS qid, t.label AS y,
         row_number() OVER (PARTITION BY q.resultId ORDER BY ((q.points - t.points) * (q.points - t.points) + (q.milliseconds - t.milliseconds) * (q.milliseconds - t.milliseconds) + (q.rank - t.rank) * (q.rank - t.rank) + (q.constructorId - t.constructorId) * (q.constructorId - t.constructorId) + (q.fastestLapSpeed - t.fastestLapSpeed) * (q.fastestLapSpeed - t.fastestLapSpeed) + (q.statusId - t.statusId) * (q.statusId - t.statusId) + (q.constructor_wins - t.constructor_wins) * (q.constructor_wins - t.constructor_wins) + (q.age - t.age) * (q.age - t.age)) / 8.0, t.resultId) AS rn
  FROM te q, tr t QUALIFY rn <= 5)
SELECT te.resultId, CAST(te.label AS INTEGER) AS actual,
       CAST(CASE WHEN sum(CASE WHEN nn.y = 2 THEN 1 ELSE 0 END) > sum(CASE WHEN nn.y = 0 THEN 1 ELSE 0 END) THEN 2 ELSE 0 END AS INTEGER) AS predict
FROM te JOIN nn ON te.resultId = nn.qid GROUP BY te.resultId, te.label
