-- Pearson's r of each state's transport inflation and its market's RON97 change.
-- uses: index_readings, transport_vs_fuel
SELECT market_id, state_name, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT yoy_pct) > 1 AND count(DISTINCT ron97_yoy_pct) > 1
            THEN corr(yoy_pct, ron97_yoy_pct) END AS r
FROM index_readings JOIN transport_vs_fuel USING (market_id, month_date)
WHERE dataset_id = 'cpi_state' AND division_code = '07' AND yoy_pct + ron97_yoy_pct IS NOT NULL
GROUP BY ALL
