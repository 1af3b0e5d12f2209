-- Things checked and things that fail, per check of results and pit stops against themselves.
WITH e AS (SELECT DISTINCT ON (resultId) * FROM race_results),
clock AS (SELECT string_split(time, ':') AS t, milliseconds AS ms FROM e
          WHERE positionOrder = 1 AND time IS NOT NULL AND time <> '\N' AND milliseconds IS NOT NULL AND milliseconds <> '\N'),
stops AS (SELECT string_split(duration, ':') AS t, milliseconds AS ms FROM (SELECT DISTINCT * FROM pit_stops))
SELECT 'runner_up' AS check_name, count(*) AS checked, count(*) FILTER (seconds <> 1) AS failed
FROM (SELECT raceId, count(*) FILTER (positionOrder = 2) AS seconds FROM e GROUP BY raceId)
UNION ALL
SELECT 'place', count(*), count(*) FILTER (CAST(position AS BIGINT) <> positionOrder) FROM e WHERE regexp_full_match(position, '[0-9]+')
UNION ALL
SELECT 'winner_time', count(*), count(*) FILTER (coalesce(len(t) <> 3 OR round(1000 * (3600 * TRY_CAST(t[1] AS INT)
       + 60 * TRY_CAST(t[2] AS INT) + TRY_CAST(t[3] AS DOUBLE))) <> TRY_CAST(ms AS BIGINT), true)) FROM clock
UNION ALL
SELECT 'lap_rank', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM e WHERE regexp_full_match(rank, '[0-9]+') GROUP BY raceId, CAST(rank AS BIGINT))
UNION ALL
SELECT 'stop_time', count(*), count(*) FILTER (coalesce(round(1000 * (TRY_CAST(t[-1] AS DOUBLE)
       + CASE WHEN len(t) = 2 THEN 60 * TRY_CAST(t[1] AS INT) ELSE 0 END)) <> ms, true)) FROM stops
