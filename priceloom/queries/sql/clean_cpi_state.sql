-- One index per market, date, state and division.
-- uses: clean_cpi_state_with_fetch_time
SELECT * EXCLUDE (fetched_at) FROM clean_cpi_state_with_fetch_time
