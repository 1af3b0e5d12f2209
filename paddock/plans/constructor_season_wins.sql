-- Season wins and points of each team from the last round's latest standings row.
WITH kept AS (SELECT * FROM constructor_standings
  QUALIFY row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) = 1),
j AS (SELECT k.*, r.year, r.round FROM kept k JOIN races r ON k.raceId = r.raceId)
SELECT year, constructorId, wins, points, races FROM (
  SELECT year, constructorId, wins, points,
         count(*) OVER (PARTITION BY year, constructorId) AS races,
         row_number() OVER (PARTITION BY year, constructorId ORDER BY round DESC, raceId DESC) AS rn
  FROM j) WHERE rn = 1
