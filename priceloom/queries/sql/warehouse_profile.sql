-- Rows and columns of the warehouse's sixteen tables.
-- uses: clean_fuel_price, clean_cpi_national, clean_cpi_state, dim_date, dim_state, fact_cpi_national
-- uses: fact_cpi_state, fact_fuel_price, cpi_yoy_national, cpi_yoy_state, fuel_monthly, transport_vs_fuel
SELECT 'raw' AS layer, 'fuelprice' AS table_name, count(*) AS n_rows, 7::BIGINT AS n_cols FROM fuelprice
UNION ALL SELECT 'raw', 'cpi_headline', count(*), 5 FROM cpi_headline
UNION ALL SELECT 'raw', 'cpi_state', count(*), 6 FROM cpi_state
UNION ALL SELECT 'clean', 'fuel_price', count(*), 5 FROM clean_fuel_price
UNION ALL SELECT 'clean', 'cpi_national', count(*), 4 FROM clean_cpi_national
UNION ALL SELECT 'clean', 'cpi_state', count(*), 5 FROM clean_cpi_state
UNION ALL SELECT 'marts', 'dim_date', count(*), 5 FROM dim_date
UNION ALL SELECT 'marts', 'dim_division', count(*), 2 FROM divisions
UNION ALL SELECT 'marts', 'dim_state', count(*), 3 FROM dim_state
UNION ALL SELECT 'marts', 'fact_cpi_national', count(*), 4 FROM fact_cpi_national
UNION ALL SELECT 'marts', 'fact_cpi_state', count(*), 5 FROM fact_cpi_state
UNION ALL SELECT 'marts', 'fact_fuel_price', count(*), 5 FROM fact_fuel_price
UNION ALL SELECT 'marts', 'cpi_yoy_national', count(*), 6 FROM cpi_yoy_national
UNION ALL SELECT 'marts', 'cpi_yoy_state', count(*), 5 FROM cpi_yoy_state
UNION ALL SELECT 'marts', 'fuel_monthly', count(*), 5 FROM fuel_monthly
UNION ALL SELECT 'marts', 'transport_vs_fuel', count(*), 6 FROM transport_vs_fuel
