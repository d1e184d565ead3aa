-- Lines, markets and date range of each extract.
-- uses: export_cpi_national, export_cpi_state, fact_fuel_price, transport_fuel_pairs
SELECT 'cpi_national' AS extract_name, count(*) AS n_rows, count(DISTINCT market_id) AS n_markets,
       min(month_date) AS first_date, max(month_date) AS last_date
FROM export_cpi_national
UNION ALL
SELECT 'cpi_state', count(*), count(DISTINCT market_id), min(month_date), max(month_date) FROM export_cpi_state
UNION ALL
SELECT 'fuel_prices', count(*), count(DISTINCT market_id), min(date_key), max(date_key) FROM fact_fuel_price
UNION ALL
SELECT 'transport_vs_fuel', count(*), count(DISTINCT market_id), min(month_date), max(month_date)
FROM transport_fuel_pairs
