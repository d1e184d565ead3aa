-- The dashboard's top row as formatted tiles.
-- uses: dashboard_kpis
WITH tiles(market_id, tile, as_of, value) AS (
    SELECT market_id, 'headline', strftime(latest_month, '%b %Y'), headline_yoy_pct FROM dashboard_kpis
    UNION ALL SELECT market_id, 'food', strftime(latest_month, '%b %Y'), food_yoy_pct FROM dashboard_kpis
    UNION ALL SELECT market_id, 'transport', strftime(latest_month, '%b %Y'), transport_yoy_pct FROM dashboard_kpis
    UNION ALL SELECT market_id, 'ron97', strftime(price_date, '%d %b %Y'), ron97_rm FROM dashboard_kpis
)
SELECT market_id, tile, as_of, value,
       coalesce(CASE tile WHEN 'ron97' THEN 'RM ' || if(value < 0, '-', '') || round(size, 2) || '/L'
                          ELSE if(value < 0, '-', '+') || round(size, 1) || '%' END, 'n/a') AS display
FROM (SELECT *, abs(value)::VARCHAR::DECIMAL(38, 20) AS size FROM tiles)
