-- Per race and driver: summed stop ordinals and truncated total time per that sum.
SELECT raceId, driverId, stop_count,
       CASE WHEN stop_count <> 0 THEN CAST(trunc(total_ms / stop_count) AS BIGINT) END AS avg_stop_time
FROM (SELECT raceId, driverId, CAST(sum(stop) AS BIGINT) AS stop_count, sum(milliseconds) AS total_ms
      FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId)
