-- The dashboard's top row.
-- uses: latest_national_readings, clean_fuel_price
WITH inflation AS (
    SELECT market_id, month_date AS latest_month,
           max(yoy_pct) FILTER (division_code = 'overall') AS headline_yoy_pct,
           max(yoy_pct) FILTER (division_code = '01') AS food_yoy_pct,
           max(yoy_pct) FILTER (division_code = '07') AS transport_yoy_pct
    FROM latest_national_readings
    GROUP BY ALL
), pump AS (
    SELECT DISTINCT ON (market_id) market_id, price_date, ron97_rm
    FROM clean_fuel_price
    ORDER BY market_id, price_date DESC
)
SELECT * FROM inflation LEFT JOIN pump USING (market_id)
