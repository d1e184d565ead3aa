-- The distinct usable dates of every price series, and of every index series of a listed division.
-- uses: usable_rows
SELECT dataset_id, market_id, state_name, division AS division_code, day
FROM usable_rows
WHERE place = 1 AND (dataset_id = 'fuelprice' OR division IN (SELECT division_code FROM divisions))
