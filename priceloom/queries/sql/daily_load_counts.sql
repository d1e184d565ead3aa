-- Delivered, refused and late state rows per market and UTC day.
-- uses: feed_rows
SELECT market_id, fetch_day, count(*) AS n_rows, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND date_diff('month', day, fetch_day) > 1) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day FROM feed_rows)
WHERE dataset_id = 'cpi_state'
GROUP BY ALL
