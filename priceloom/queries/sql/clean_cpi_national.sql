-- One national index per market, date and division.
-- uses: usable_rows
SELECT market_id, day AS month_date, division AS division_code, "index" AS cpi_index
FROM usable_rows
WHERE dataset_id = 'cpi_headline' AND place = 1
