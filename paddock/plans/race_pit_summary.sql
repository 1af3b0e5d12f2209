-- Per race: stops, drivers who stopped, mean stop time, stops over a minute.
SELECT raceId, count(*) AS stops, count(DISTINCT driverId) AS drivers, avg(milliseconds) AS mean_ms,
       CAST(sum(CASE WHEN milliseconds > 60000 THEN 1 ELSE 0 END) AS BIGINT) AS long_stops
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId
