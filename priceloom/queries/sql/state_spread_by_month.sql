-- The highest and lowest state of each market and month.
-- uses: cpi_yoy_state
SELECT market_id, month_date, count(*) AS n_states,
       first(state_name ORDER BY yoy_pct DESC, state_name) AS highest_state, max(yoy_pct) AS highest_yoy_pct,
       first(state_name ORDER BY yoy_pct, state_name) AS lowest_state, min(yoy_pct) AS lowest_yoy_pct,
       round(max(yoy_pct) - min(yoy_pct), 2) AS spread_pp
FROM cpi_yoy_state
WHERE yoy_pct IS NOT NULL
GROUP BY ALL
