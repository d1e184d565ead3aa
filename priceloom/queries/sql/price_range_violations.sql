-- Implausible prices with their neighbours.
-- uses: prices_by_fuel
SELECT *, lag(price_rm) OVER history AS previous_rm, lead(price_rm) OVER history AS next_rm
FROM prices_by_fuel
WHERE fuel <> 'ron95'
WINDOW history AS (PARTITION BY market_id, fuel ORDER BY price_date)
QUALIFY price_rm < 1 OR price_rm > 8
