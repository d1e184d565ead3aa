-- The top three divisions of each market and month.
-- uses: national_readings
SELECT market_id, month_date,
       row_number() OVER (PARTITION BY market_id, month_date ORDER BY yoy_pct DESC, division_name, division_code)
           AS position,
       division_code, division_name, yoy_pct
FROM national_readings
WHERE division_code <> 'overall' AND yoy_pct IS NOT NULL
QUALIFY position <= 3
