-- Each division's part of the headline under the basket in force.
-- uses: cpi_yoy_national
WITH weights AS (
    SELECT DISTINCT ON (market_id, valid_from, division_code) market_id, valid_from, division_code, weight
    FROM basket_weights JOIN divisions USING (division_code)
    WHERE valid_from IS NOT NULL AND weight > 0 AND division_code != 'overall'
    ORDER BY fetched_at DESC, weight DESC
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY market_id, valid_from) AS weight_share FROM weights
), headlines AS (
    SELECT market_id, month_date, yoy_pct AS headline_yoy_pct, lag(month_date, 12) OVER history AS base_date,
           lag(cpi_index, 12) OVER history AS base_index,
           (SELECT max(valid_from) FROM weights w WHERE w.market_id = n.market_id AND valid_from <= month_date)
               AS valid_from
    FROM cpi_yoy_national n WHERE division_code = 'overall'
    WINDOW history AS (PARTITION BY market_id ORDER BY month_date)
), parts AS (
    SELECT market_id, month_date, division_code, base_date, valid_from, weight_share,
           100 * weight_share * (cpi_index - earlier_index) / base_index AS contribution_pp, headline_yoy_pct
    FROM headlines JOIN shares USING (market_id, valid_from)
    LEFT JOIN cpi_yoy_national USING (market_id, month_date, division_code)
    LEFT JOIN (
        SELECT market_id, month_date AS base_date, division_code, cpi_index AS earlier_index FROM cpi_yoy_national
    ) USING (market_id, base_date, division_code)
    WHERE headline_yoy_pct IS NOT NULL
), summed AS (
    SELECT *, headline_yoy_pct - coalesce(sum(contribution_pp) OVER (PARTITION BY market_id, month_date), 0) AS rest
    FROM parts
)
SELECT * EXCLUDE (rest), if(abs(rest) <= 1e-9, 0, rest) AS residual_pp FROM summed
