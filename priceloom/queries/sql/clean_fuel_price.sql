-- One row of price levels per market and date.
-- uses: usable_rows
SELECT market_id, day AS price_date, ron95 AS ron95_rm, ron97 AS ron97_rm, diesel AS diesel_rm
FROM usable_rows
WHERE dataset_id = 'fuelprice' AND place = 1
