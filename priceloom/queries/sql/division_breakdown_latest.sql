-- The divisions of each market's latest month, ranked and set against the headline.
-- uses: latest_national_readings, headline_history
SELECT r.market_id, division_code, division_name, r.month_date, r.yoy_pct,
       row_number() OVER (PARTITION BY r.market_id ORDER BY r.yoy_pct DESC, division_name, division_code) AS position,
       h.yoy_pct AS headline_yoy_pct, r.yoy_pct > h.yoy_pct AS above_headline
FROM latest_national_readings r LEFT JOIN headline_history h ON h.market_id = r.market_id AND h.is_latest
WHERE division_code <> 'overall' AND r.yoy_pct IS NOT NULL
