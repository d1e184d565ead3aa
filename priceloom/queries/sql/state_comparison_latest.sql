-- The states of each market's latest month, ranked.
-- uses: cpi_yoy_state
SELECT market_id, state_name, month_date, yoy_pct,
       row_number() OVER (PARTITION BY market_id ORDER BY yoy_pct DESC, state_name) AS position
FROM (SELECT * FROM cpi_yoy_state QUALIFY rank() OVER (PARTITION BY market_id ORDER BY month_date DESC) = 1)
WHERE yoy_pct IS NOT NULL
