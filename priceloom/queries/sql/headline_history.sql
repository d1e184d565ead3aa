-- Overall national inflation since 2015.
-- uses: index_readings
SELECT market_id, month_date, yoy_pct,
       lead(month_date) OVER (PARTITION BY market_id ORDER BY month_date) IS NULL AS is_latest
FROM index_readings
WHERE dataset_id = 'cpi_headline' AND division_code = 'overall' AND year(month_date) >= 2015 AND yoy_pct IS NOT NULL
