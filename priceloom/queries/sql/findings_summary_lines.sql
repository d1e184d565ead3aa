-- The findings as formatted lines.
-- uses: findings_report
WITH lines(market_id, indicator, entity, as_of, value) AS (
    SELECT market_id, 'headline', NULL, strftime(latest_month, '%B %Y'), headline_yoy_pct FROM findings_report
    UNION ALL SELECT market_id, 'hottest_division', hottest_division, NULL, hottest_yoy_pct FROM findings_report
    UNION ALL SELECT market_id, 'coolest_division', coolest_division, NULL, coolest_yoy_pct FROM findings_report
    UNION ALL SELECT market_id, 'highest_state', highest_state, NULL, highest_yoy_pct FROM findings_report
    UNION ALL SELECT market_id, 'lowest_state', lowest_state, NULL, lowest_yoy_pct FROM findings_report
    UNION ALL SELECT market_id, 'ron97', NULL, strftime(ron97_date, '%d %b %Y'), ron97_rm FROM findings_report
    UNION ALL SELECT market_id, 'correlation', NULL, NULL, r FROM findings_report
), parts AS (
    SELECT *, if(value < 0, '-', '') AS minus, abs(value)::VARCHAR::DECIMAL(38, 20) AS size FROM lines
)
SELECT market_id, indicator, entity, as_of, value,
       coalesce(CASE indicator WHEN 'ron97' THEN 'RM ' || minus || round(size, 2) || '/litre'
                               WHEN 'correlation' THEN minus || round(size, 2)
                               ELSE if(value < 0, '-', '+') || round(size, 1) || '%' END, 'n/a') AS display
FROM parts
