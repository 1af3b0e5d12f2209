-- Per race and team, the standings row with the largest constructorStandingsId.
SELECT raceId, constructorId, constructorStandingsId, points, wins FROM (SELECT * FROM constructor_standings
  QUALIFY row_number() OVER (PARTITION BY raceId, constructorId ORDER BY constructorStandingsId DESC) = 1)
