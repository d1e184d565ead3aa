-- The inflation history of every saved choice.
-- uses: national_readings
SELECT selection_id, market_id, month_date, division_code, division_name, yoy_pct
FROM explorer_selections JOIN national_readings USING (market_id)
WHERE yoy_pct IS NOT NULL AND year(month_date) >= coalesce(from_year, 2018)
  AND if(division_names IS NULL, division_code IN ('overall', '01', '07'), list_contains(division_names, division_name))
