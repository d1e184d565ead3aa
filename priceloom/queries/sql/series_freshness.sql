-- Every series' last date against the last date of its feed.
-- uses: series_dates
SELECT *, date_diff('month', last_date, max(last_date) OVER (PARTITION BY dataset_id, market_id)) AS months_behind,
       year(last_date) >= 2026 AS fresh
FROM (SELECT * EXCLUDE (day), max(day) AS last_date FROM series_dates GROUP BY ALL)
