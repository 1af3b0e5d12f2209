-- Races with the start-time sentinel as null.
SELECT raceId, year, round, circuitId, name, date, NULLIF(time, '\N') AS time, url FROM races
