-- The state readings, compared with those known before 2026.
-- uses: usable_rows, state_readings
WITH first_load AS (
    SELECT market_id, state_name, division AS division_code, day AS month_date, arg_min("index", place) AS old_index
    FROM usable_rows
    WHERE dataset_id = 'cpi_state' AND fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ALL
)
SELECT market_id, state_name, division_code, month_date, cpi_index, fetched_at,
       CASE old_index = cpi_index WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS outcome
FROM state_readings LEFT JOIN first_load USING (market_id, state_name, division_code, month_date)
