-- State inflation against the national figure.
-- uses: state_readings, national_readings
SELECT market_id, s.state_name, division_code, month_date, s.yoy_pct AS state_yoy_pct,
       n.yoy_pct AS national_yoy_pct, round(s.yoy_pct - n.yoy_pct, 2) AS gap_pp
FROM state_readings s LEFT JOIN national_readings n USING (market_id, division_code, month_date)
WHERE s.yoy_pct IS NOT NULL
