-- The rows of national inflation that differ from those known before 2026.
-- uses: usable_rows, national_readings
WITH first_load AS (
    SELECT market_id, division AS division_code, day AS month_date, arg_min("index", place) AS old_index
    FROM usable_rows
    WHERE dataset_id = 'cpi_headline' AND fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ALL
), based AS (
    SELECT *, lag(old_index, 12) OVER (PARTITION BY market_id, division_code ORDER BY month_date) AS old_base
    FROM first_load
)
SELECT market_id, division_code, month_date, if(old_index IS NULL, 'inserted', 'updated') AS change_type,
       old_index, cpi_index, round(100 * (old_index / old_base - 1), 2) AS old_yoy_pct, yoy_pct
FROM national_readings LEFT JOIN based USING (market_id, division_code, month_date)
WHERE old_index IS DISTINCT FROM cpi_index OR old_yoy_pct IS DISTINCT FROM yoy_pct
