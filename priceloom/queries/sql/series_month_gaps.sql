-- Steps other than one month in any series.
-- uses: series_dates
WITH dates AS (
    SELECT DISTINCT * REPLACE (if(dataset_id = 'fuelprice', date_trunc('month', day)::DATE, day) AS day)
    FROM series_dates
), steps AS (
    SELECT * RENAME (day AS previous_date),
           lead(day) OVER (PARTITION BY dataset_id, market_id, state_name, division_code ORDER BY day) AS next_date
    FROM dates
)
SELECT *, date_diff('month', previous_date, next_date) AS step_months FROM steps WHERE step_months <> 1
