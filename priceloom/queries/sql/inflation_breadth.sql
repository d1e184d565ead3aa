-- The headline beside the median division and the numbers of divisions that rise fast or fall.
-- uses: national_readings
SELECT market_id, month_date, h.yoy_pct AS headline_yoy_pct, round(median(d.yoy_pct), 3) AS median_yoy_pct,
       count(*) AS n_divisions, count(*) FILTER (d.yoy_pct > 3) AS n_rising_fast,
       count(*) FILTER (d.yoy_pct < 0) AS n_falling
FROM national_readings d
LEFT JOIN (FROM national_readings WHERE division_code = 'overall') h USING (market_id, month_date)
WHERE d.division_code <> 'overall' AND d.yoy_pct IS NOT NULL
GROUP BY ALL
