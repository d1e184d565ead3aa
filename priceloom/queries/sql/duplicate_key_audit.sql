-- Natural keys with more than one usable row.
-- uses: usable_rows
WITH deliveries AS (
    SELECT *, ["index", ron95, ron97, diesel] AS figures,
           fetched_at = max(fetched_at) OVER (PARTITION BY dataset_id, market_id, day, state_name, division)
               AS is_latest
    FROM usable_rows
)
SELECT dataset_id, market_id, day AS date_key, state_name, division AS division_code, count(*) AS n_rows,
       count(DISTINCT figures) AS n_values, count(DISTINCT figures) FILTER (is_latest) > 1 AS ambiguous
FROM deliveries
GROUP BY ALL
HAVING count(*) > 1
