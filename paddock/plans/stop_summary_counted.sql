-- Per race and driver: number of stops and truncated mean stop time.
SELECT raceId, driverId, stop_count, CAST(trunc(total_ms / stop_count) AS BIGINT) AS avg_stop_time
FROM (SELECT raceId, driverId, count(*) AS stop_count, sum(milliseconds) AS total_ms
      FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId)
