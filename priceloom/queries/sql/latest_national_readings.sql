-- The national readings of each market's latest date.
-- uses: national_readings
SELECT * FROM national_readings QUALIFY rank() OVER (PARTITION BY market_id ORDER BY month_date DESC) = 1
