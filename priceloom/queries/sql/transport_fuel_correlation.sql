-- Pearson's r of the transport and RON97 changes per market.
-- uses: transport_fuel_pairs
SELECT market_id, count(*) AS n_pairs, min(month_date) AS first_month, max(month_date) AS last_month,
       CASE WHEN count(DISTINCT transport_cpi_yoy_pct) > 1 AND count(DISTINCT ron97_yoy_pct) > 1
            THEN corr(transport_cpi_yoy_pct, ron97_yoy_pct) END AS r
FROM transport_fuel_pairs
GROUP BY market_id
