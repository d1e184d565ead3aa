-- The price history under the fuels' chart labels.
-- uses: prices_by_fuel
SELECT market_id, price_date AS date_key, if(fuel = 'diesel', 'Diesel', upper(fuel)) AS fuel, price_rm AS rm
FROM prices_by_fuel
