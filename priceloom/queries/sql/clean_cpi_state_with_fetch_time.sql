-- One index per market, date, state and division, with the time at which it was fetched.
-- uses: usable_rows
SELECT market_id, day AS month_date, state_name, division AS division_code, "index" AS cpi_index, fetched_at
FROM usable_rows
WHERE dataset_id = 'cpi_state' AND place = 1
