-- Weighted measures of underlying inflation.
-- uses: inflation_contributions, cpi_yoy_national
WITH lined_up AS (
    SELECT *, sum(weight_share) OVER (PARTITION BY market_id, month_date) AS total,
           sum(weight_share) OVER (PARTITION BY market_id, month_date ORDER BY yoy_pct, division_code DESC) AS reached
    FROM inflation_contributions JOIN cpi_yoy_national USING (market_id, month_date, division_code)
    WHERE yoy_pct IS NOT NULL
), measured AS (
    SELECT market_id, month_date, headline_yoy_pct, count(*) AS n_divisions, sum(weight_share) AS coverage,
           sum(weight_share * yoy_pct) FILTER (division_code NOT IN ('01', '07'))
               / sum(weight_share) FILTER (division_code NOT IN ('01', '07')) AS ex_food_transport_pct,
           sum(yoy_pct * greatest(0, least(reached, 0.85 * total) - greatest(reached - weight_share, 0.15 * total)))
               / (0.7 * max(total)) AS trimmed_mean_pct,
           min(yoy_pct) FILTER (reached >= total / 2 - 1e-9) AS weighted_median_pct
    FROM lined_up GROUP BY market_id, month_date, headline_yoy_pct
)
SELECT * REPLACE (if(abs(ex_food_transport_pct) <= 1e-9, 0, ex_food_transport_pct) AS ex_food_transport_pct,
                  if(abs(trimmed_mean_pct) <= 1e-9, 0, trimmed_mean_pct) AS trimmed_mean_pct)
FROM measured
