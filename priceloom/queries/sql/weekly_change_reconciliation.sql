-- Published weekly changes that differ from the difference of the levels.
-- uses: feed_rows
WITH winners AS (
    SELECT DISTINCT ON (market_id, day, kind) *, coalesce(series_type, 'level') AS kind
    FROM feed_rows
    WHERE dataset_id = 'fuelprice' AND day IS NOT NULL
    ORDER BY fetched_at DESC, ron95 DESC NULLS LAST, ron97 DESC NULLS LAST, diesel DESC NULLS LAST
), figures AS (
    SELECT market_id, day AS price_date, kind, unnest(['ron95', 'ron97', 'diesel']) AS fuel,
           unnest([ron95, ron97, diesel]) AS figure
    FROM winners
), computed AS (
    SELECT market_id, price_date, fuel, lag(price_date) OVER history AS previous_date,
           figure::DECIMAL(28, 9) - lag(figure::DECIMAL(28, 9)) OVER history AS difference
    FROM figures
    WHERE kind = 'level'
    WINDOW history AS (PARTITION BY market_id, fuel ORDER BY price_date)
)
SELECT market_id, price_date, fuel, previous_date, difference::VARCHAR::DOUBLE AS computed_change,
       figure AS published_change
FROM computed JOIN figures USING (market_id, price_date, fuel)
WHERE kind = 'change_weekly' AND abs(difference - figure::DECIMAL(28, 9)) > 0.005
