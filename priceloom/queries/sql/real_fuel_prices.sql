-- Prices deflated by the latest overall index.
-- uses: clean_fuel_price, clean_cpi_national
SELECT p.market_id, price_date, month_date AS cpi_date, cpi_index, 100 * ron95_rm / cpi_index AS ron95_real,
       100 * ron97_rm / cpi_index AS ron97_real, 100 * diesel_rm / cpi_index AS diesel_real
FROM clean_fuel_price p
ASOF LEFT JOIN (FROM clean_cpi_national WHERE division_code = 'overall') c
  ON c.market_id = p.market_id AND p.price_date >= c.month_date
