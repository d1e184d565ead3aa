-- State readings that changed by more than 40% in a year.
-- uses: state_readings
SELECT market_id, state_name, division_code, month_date, cpi_index, base_date, base_index, yoy_pct
FROM state_readings
WHERE abs(yoy_pct) > 40
