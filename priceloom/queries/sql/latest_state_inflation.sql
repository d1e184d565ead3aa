-- Every state's latest overall reading.
-- uses: cpi_yoy_state
SELECT DISTINCT ON (market_id, state_name) market_id, state_name, month_date, cpi_index, yoy_pct
FROM cpi_yoy_state
ORDER BY month_date DESC
