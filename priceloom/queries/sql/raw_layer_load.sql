-- The records of the current snapshots.
-- uses: response_records
SELECT * EXCLUDE (age) FROM response_records WHERE age = 1
