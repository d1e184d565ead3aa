-- Pearson's r of transport inflation and the RON97 change of up to six months before.
-- uses: transport_vs_fuel
SELECT market_id, date_diff('month', f.month_date, t.month_date) AS lead_months, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT t.transport_cpi_yoy_pct) > 1 AND count(DISTINCT f.ron97_yoy_pct) > 1
            THEN corr(t.transport_cpi_yoy_pct, f.ron97_yoy_pct) END AS r
FROM transport_vs_fuel t JOIN transport_vs_fuel f USING (market_id)
WHERE lead_months BETWEEN 0 AND 6 AND t.transport_cpi_yoy_pct + f.ron97_yoy_pct IS NOT NULL
GROUP BY ALL
