WITH dated AS (
  SELECT e.*, r.year, r.round
  FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, positionOrder, points FROM race_results) e
  JOIN races r USING (raceId)
), driver_form AS (
  SELECT a.resultId, count(b.resultId) AS starts, count(*) FILTER (WHERE b.positionOrder = 2) AS seconds,
         coalesce(sum(b.points), 0.0) AS points_before,
         first(b.positionOrder ORDER BY b.year DESC, b.round DESC, b.raceId DESC, b.resultId DESC) AS last_order
  FROM dated a LEFT JOIN dated b
    ON b.driverId = a.driverId AND (b.year < a.year OR (b.year = a.year AND b.round < a.round))
  GROUP BY a.resultId
), standing AS (
  SELECT s.raceId, s.constructorId, s.wins, r.year, r.round
  FROM constructor_standings s JOIN races r USING (raceId)
  QUALIFY row_number() OVER (PARTITION BY s.raceId, s.constructorId ORDER BY s.constructorStandingsId DESC) = 1
), team_form AS (
  SELECT a.resultId, first(s.wins ORDER BY s.round DESC, s.raceId DESC) AS wins
  FROM dated a JOIN standing s ON s.constructorId = a.constructorId AND s.year = a.year AND s.round < a.round
  GROUP BY a.resultId
)
SELECT resultId, raceId, driverId, starts, seconds, points_before, last_order, coalesce(wins, 0) AS team_wins
FROM dated JOIN driver_form USING (resultId) LEFT JOIN team_form USING (resultId)
