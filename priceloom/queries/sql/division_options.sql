-- The divisions on offer in each market.
-- uses: national_readings
SELECT DISTINCT market_id, division_code, division_name,
       dense_rank() OVER (PARTITION BY market_id ORDER BY division_code) AS position,
       max(year(month_date)) OVER (PARTITION BY market_id) AS max_year
FROM national_readings
