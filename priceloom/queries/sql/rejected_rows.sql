-- Refused raw rows with their reasons.
-- uses: feed_rows
SELECT dataset_id, market_id, date, state, division, series_type, "index", ron95, ron97, diesel, fetched_at, reason
FROM feed_rows
WHERE reason IS NOT NULL AND series_type IS DISTINCT FROM 'change_weekly'
