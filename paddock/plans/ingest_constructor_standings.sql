-- The latest standings row per race and team.
SELECT raceId, constructorId, constructorStandingsId, points, position, positionText, wins FROM (SELECT * FROM constructor_standings
  QUALIFY row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) = 1)
