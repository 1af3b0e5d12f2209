-- Points and wins of a team's season up to each race it entered, and the standings as published.
WITH e AS (SELECT DISTINCT r.resultId, r.raceId, r.constructorId, r.points, r.positionOrder, s.year, s.round
           FROM race_results r JOIN races s ON r.raceId = s.raceId),
entered AS (SELECT DISTINCT raceId, constructorId, year, round FROM e),
published AS (SELECT raceId, constructorId, arg_max(points, constructorStandingsId) AS points, arg_max(wins, constructorStandingsId) AS wins
              FROM constructor_standings GROUP BY 1, 2)
SELECT t.raceId, t.constructorId, sum(e.points) AS points, count(*) FILTER (e.positionOrder = 1) AS wins,
       any_value(p.points) AS published_points, any_value(p.wins) AS published_wins
FROM entered t
JOIN e ON e.constructorId = t.constructorId AND e.year = t.year AND (e.raceId = t.raceId OR e.round < t.round)
LEFT JOIN published p ON p.raceId = t.raceId AND p.constructorId = t.constructorId
GROUP BY t.raceId, t.constructorId
