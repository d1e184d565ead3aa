-- The pass-through of RON97 changes in months with an unchanged and with a changed RON95 price.
-- uses: transport_vs_fuel
SELECT m.market_id, if(m.ron95_rm = b.ron95_rm, 'administered', 'floating') AS regime, count(*) AS n_pairs,
       avg(m.ron97_rm - m.ron95_rm) AS mean_premium_rm,
       CASE WHEN count(*) >= 12 AND count(DISTINCT m.ron97_yoy_pct) > 1
            THEN regr_slope(m.transport_cpi_yoy_pct, m.ron97_yoy_pct) END AS slope
FROM transport_vs_fuel m
JOIN transport_vs_fuel b ON b.market_id = m.market_id AND b.month_date = m.month_date - INTERVAL 1 MONTH
WHERE m.ron95_rm + b.ron95_rm + m.transport_cpi_yoy_pct + m.ron97_yoy_pct IS NOT NULL
GROUP BY ALL
