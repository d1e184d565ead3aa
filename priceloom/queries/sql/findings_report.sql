-- Each market's findings.
-- uses: headline_history, division_breakdown_latest, state_comparison_latest, clean_fuel_price
-- uses: transport_fuel_correlation
WITH headline AS (
    SELECT market_id, month_date AS latest_month, yoy_pct AS headline_yoy_pct FROM headline_history WHERE is_latest
), division_ends AS (
    SELECT market_id,
           first(division_name ORDER BY position) AS hottest_division, max(yoy_pct) AS hottest_yoy_pct,
           first(division_name ORDER BY yoy_pct, division_name) AS coolest_division, min(yoy_pct) AS coolest_yoy_pct
    FROM division_breakdown_latest
    GROUP BY market_id
), state_ends AS (
    SELECT market_id,
           first(state_name ORDER BY position) AS highest_state, max(yoy_pct) AS highest_yoy_pct,
           first(state_name ORDER BY yoy_pct, state_name) AS lowest_state, min(yoy_pct) AS lowest_yoy_pct
    FROM state_comparison_latest
    GROUP BY market_id
), pump AS (
    SELECT DISTINCT ON (market_id) market_id, price_date AS ron97_date, ron97_rm
    FROM clean_fuel_price
    WHERE ron97_rm IS NOT NULL
    ORDER BY market_id, price_date DESC
)
SELECT * EXCLUDE (n_pairs, first_month, last_month), coalesce(n_pairs, 0) AS n_pairs
FROM headline
LEFT JOIN division_ends USING (market_id)
LEFT JOIN state_ends USING (market_id)
LEFT JOIN pump USING (market_id)
LEFT JOIN transport_fuel_correlation USING (market_id)
