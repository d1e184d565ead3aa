-- What became of every raw row.
-- uses: feed_rows, usable_rows
WITH fates AS (
    SELECT dataset_id, market_id, 'filtered' AS fate FROM feed_rows WHERE reason IS NOT NULL
    UNION ALL
    SELECT dataset_id, market_id,
           CASE WHEN place > 1 THEN 'superseded'
                WHEN dataset_id = 'fuelprice' OR division IN (SELECT division_code FROM divisions) THEN 'loaded'
                ELSE 'unmapped' END
    FROM usable_rows
)
SELECT dataset_id, market_id, count(*) AS n_raw,
       count(*) FILTER (fate = 'filtered') AS n_filtered, count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'unmapped') AS n_unmapped, count(*) FILTER (fate = 'loaded') AS n_loaded
FROM fates
GROUP BY ALL
