-- State series scaled to a 2024 mean of 100.
-- uses: state_readings
WITH bases AS (
    SELECT market_id, state_name, division_code, avg(cpi_index) AS base
    FROM state_readings
    WHERE year(month_date) = 2024
    GROUP BY ALL
    HAVING count(DISTINCT month(month_date)) = 12
)
SELECT market_id, state_name, division_code, month_date, cpi_index, 100 * cpi_index / base AS rebased_index
FROM state_readings JOIN bases USING (market_id, state_name, division_code)
