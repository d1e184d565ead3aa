-- The least-squares line from the RON97 change to transport inflation.
-- uses: transport_fuel_pairs
WITH lines AS (
    SELECT market_id, count(*) AS n_pairs, count(*) >= 12 AND count(DISTINCT ron97_yoy_pct) > 1 AS estimable,
           regr_slope(transport_cpi_yoy_pct, ron97_yoy_pct) AS b,
           regr_intercept(transport_cpi_yoy_pct, ron97_yoy_pct) AS a
    FROM transport_fuel_pairs
    GROUP BY market_id
)
SELECT market_id, n_pairs, if(estimable, b, NULL) AS slope, if(estimable, a, NULL) AS intercept FROM lines
