-- Monthly mean prices, rounded in whole-number arithmetic, and the number of dates behind them.
-- uses: clean_fuel_price
WITH months AS (
    SELECT market_id, date_trunc('month', price_date)::DATE AS month_date, count(*) AS n_dates,
           [list(ron95_rm), list(ron97_rm), list(diesel_rm)]::DECIMAL(28, 9)[][] AS fuels
    FROM clean_fuel_price
    GROUP BY ALL
), means AS (
    SELECT *, [sign(list_sum(p)) * (((abs(list_sum(p)) * 1000000000)::HUGEINT + 500000 * list_count(p))
               // (1000000 * list_count(p))) / 1000 FOR p IN fuels] AS mean
    FROM months
)
SELECT market_id, month_date, n_dates, mean[1] AS ron95_rm, mean[2] AS ron97_rm, mean[3] AS diesel_rm FROM means
