-- Overall, food and transport inflation since 2018.
-- uses: national_readings
SELECT market_id, month_date, division_code, division_name, yoy_pct
FROM national_readings
WHERE yoy_pct IS NOT NULL AND year(month_date) >= 2018 AND division_code IN ('overall', '01', '07')
