-- Pearson's r over the 24 calendar months that end with each pair.
-- uses: transport_fuel_pairs
SELECT market_id, e.month_date, count(*) AS n_pairs,
       CASE WHEN count(*) >= 12 AND count(DISTINCT p.transport_cpi_yoy_pct) > 1 AND count(DISTINCT p.ron97_yoy_pct) > 1
            THEN corr(p.transport_cpi_yoy_pct, p.ron97_yoy_pct) END AS r
FROM transport_fuel_pairs e JOIN transport_fuel_pairs p USING (market_id)
WHERE date_diff('month', p.month_date, e.month_date) BETWEEN 0 AND 23
GROUP BY ALL
