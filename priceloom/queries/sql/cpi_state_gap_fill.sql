-- Every month of every state series, with the missing ones interpolated.
-- uses: clean_cpi_state, fact_cpi_national
WITH readings AS (
    SELECT *, lead(month_date) OVER history AS next_date, lead(cpi_index) OVER history AS next_index
    FROM clean_cpi_state JOIN divisions USING (division_code) WHERE day(month_date) = 1
    WINDOW history AS (PARTITION BY market_id, state_name, division_code ORDER BY month_date)
), calendar AS (
    SELECT *, (month_date + to_months(step::INT))::DATE AS filled_date, step / span AS along
    FROM (SELECT *, unnest(range(span)) AS step
          FROM (SELECT *, coalesce(date_diff('month', month_date, next_date), 1) AS span FROM readings))
), estimates AS (
    SELECT c.*, (1 - along) * c.cpi_index + along * next_index AS linear,
           m.cpi_index * ((1 - along) * c.cpi_index / a.cpi_index + along * next_index / b.cpi_index) AS national
    FROM calendar c
    LEFT JOIN fact_cpi_national a
        ON a.market_id = c.market_id AND a.division_code = c.division_code AND a.date_key = month_date
    LEFT JOIN fact_cpi_national b
        ON b.market_id = c.market_id AND b.division_code = c.division_code AND b.date_key = next_date
    LEFT JOIN fact_cpi_national m
        ON m.market_id = c.market_id AND m.division_code = c.division_code AND m.date_key = filled_date
)
SELECT market_id, state_name, division_code, filled_date AS month_date,
       if(step = 0, cpi_index, coalesce(national, linear)) AS cpi_index,
       CASE WHEN step = 0 THEN 'observed' WHEN national IS NULL THEN 'linear' ELSE 'national' END AS method,
       if(step = 0, 0, span - 1) AS gap_months
FROM estimates
