-- National series divided by their seasonal factors.
-- uses: national_readings
WITH monthly AS (
    SELECT market_id, division_code, month_date, cpi_index, month(month_date) AS season
    FROM national_readings
    WHERE day(month_date) = 1
), spans AS (
    SELECT *, list(cpi_index) OVER (
               PARTITION BY market_id, division_code ORDER BY month_date
               RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING
           ) AS span
    FROM monthly
), raw_factors AS (
    SELECT market_id, division_code, season,
           avg(12 * cpi_index / (list_sum(span) - (span[1] + span[13]) / 2)) AS raw_factor
    FROM spans
    WHERE len(span) = 13
    GROUP BY ALL
), factors AS (
    SELECT *, raw_factor / avg(raw_factor) OVER series AS seasonal_factor
    FROM raw_factors
    WINDOW series AS (PARTITION BY market_id, division_code)
    QUALIFY count(*) OVER series = 12
)
SELECT market_id, division_code, month_date, cpi_index, seasonal_factor, cpi_index / seasonal_factor AS adjusted_index
FROM monthly LEFT JOIN factors USING (market_id, division_code, season)
