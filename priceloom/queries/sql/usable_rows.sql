-- The raw rows that pass cleaning. In each natural key, place 1 is the row that counts.
-- uses: feed_rows
SELECT *, row_number() OVER (
           PARTITION BY dataset_id, market_id, state_name, division, day
           ORDER BY fetched_at DESC, "index" DESC, ron95 DESC NULLS LAST, ron97 DESC NULLS LAST, diesel DESC NULLS LAST
       ) AS place
FROM feed_rows
WHERE reason IS NULL
