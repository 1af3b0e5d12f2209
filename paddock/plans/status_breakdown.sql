-- Entries per finish status text and their share of all entries.
WITH e AS (SELECT DISTINCT * FROM race_results),
c AS (SELECT coalesce(s.status, 'unknown') AS status, count(*) AS entries
      FROM e LEFT JOIN finish_status s ON e.statusId = s.statusId GROUP BY 1)
SELECT status, entries, entries / sum(entries) OVER () AS share FROM c
