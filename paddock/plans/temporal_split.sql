-- Training, test or neither, by race year.
SELECT e.resultId, r.year,
       CASE WHEN r.year BETWEEN 1950 AND 2010 THEN 'train' WHEN r.year BETWEEN 2011 AND 2017 THEN 'test' ELSE 'none' END AS split
FROM (SELECT DISTINCT * FROM race_results) e LEFT JOIN races r ON e.raceId = r.raceId
