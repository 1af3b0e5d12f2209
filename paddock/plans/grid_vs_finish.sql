-- Second places and wins per starting slot.
SELECT grid, count(*) AS entries,
       CAST(sum(CASE WHEN positionOrder = 2 THEN 1 ELSE 0 END) AS BIGINT) AS seconds,
       CAST(sum(CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       sum(CASE WHEN positionOrder = 2 THEN 1 ELSE 0 END) / count(*) AS second_rate
FROM (SELECT DISTINCT * FROM race_results) GROUP BY grid
