-- Every version of each state reading.
-- uses: usable_rows
WITH fetches AS (
    SELECT market_id, state_name, division_code, day AS month_date, fetched_at, max("index") AS cpi_index
    FROM usable_rows JOIN divisions ON division = division_code
    WHERE dataset_id = 'cpi_state'
    GROUP BY ALL
), changes AS (
    SELECT * FROM fetches
    QUALIFY cpi_index IS DISTINCT FROM
            lag(cpi_index) OVER (PARTITION BY market_id, state_name, division_code, month_date ORDER BY fetched_at)
)
SELECT market_id, state_name, division_code, month_date, row_number() OVER reading AS version, cpi_index,
       fetched_at AS valid_from, lead(fetched_at) OVER reading AS valid_to
FROM changes
WINDOW reading AS (PARTITION BY market_id, state_name, division_code, month_date ORDER BY fetched_at)
