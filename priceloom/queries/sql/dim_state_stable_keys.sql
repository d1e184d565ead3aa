-- The states known before 2026, numbered in order, and after them those that came later.
-- uses: usable_rows
WITH states AS (
    SELECT market_id, state_name, min(fetched_at) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_new
    FROM usable_rows
    WHERE dataset_id = 'cpi_state'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY is_new, market_id, state_name) AS state_key, * FROM states
