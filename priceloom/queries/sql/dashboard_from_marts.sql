-- Every data point of the dashboard's five panels.
-- uses: dashboard_kpis, division_options, explorer_default_view, state_comparison_latest, pump_prices_long
SELECT market_id, 'kpi' AS panel, unnest(['headline', 'food', 'transport', 'ron97']) AS item,
       unnest([latest_month, latest_month, latest_month, price_date]) AS as_of,
       unnest([headline_yoy_pct, food_yoy_pct, transport_yoy_pct, ron97_rm]) AS value,
       NULL::VARCHAR AS label, NULL::BIGINT AS position
FROM dashboard_kpis
UNION ALL SELECT market_id, 'options', division_code, NULL, max_year, division_name, position FROM division_options
UNION ALL SELECT market_id, 'history', division_code, month_date, yoy_pct, division_name, NULL
FROM explorer_default_view
UNION ALL SELECT market_id, 'states', state_name, month_date, yoy_pct, NULL, position FROM state_comparison_latest
UNION ALL SELECT market_id, 'prices', fuel, date_key, rm, NULL, NULL FROM pump_prices_long
