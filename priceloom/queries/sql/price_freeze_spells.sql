-- Runs of two or more equal prices.
-- uses: prices_by_fuel
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, fuel ORDER BY price_date)
              - row_number() OVER (PARTITION BY market_id, fuel, price_rm ORDER BY price_date) AS island
    FROM prices_by_fuel
), spells AS (
    SELECT market_id, fuel, min(price_date) AS start_date, max(price_date) AS end_date, price_rm, count(*) AS n_prices
    FROM islands
    GROUP BY market_id, fuel, price_rm, island
    HAVING count(*) > 1
)
SELECT *, row_number() OVER (PARTITION BY market_id, fuel ORDER BY n_prices DESC, start_date) = 1 AS is_longest
FROM spells
