-- Each fuel's low, peak and last price per year.
-- uses: prices_by_fuel
SELECT market_id, fuel, year(price_date) AS year, count(*) AS n_prices,
       min(price_rm) AS min_rm, first(price_date ORDER BY price_rm, price_date) AS min_date,
       max(price_rm) AS max_rm, first(price_date ORDER BY price_rm DESC, price_date) AS max_date,
       arg_max(price_rm, price_date) AS last_rm
FROM prices_by_fuel
GROUP BY ALL
