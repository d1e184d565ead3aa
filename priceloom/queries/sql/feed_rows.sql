-- Every raw row of the three feeds, with its date and trimmed state, and why cleaning refuses it, if it does.
WITH delivered AS (
    SELECT 'fuelprice' AS dataset_id, * FROM fuelprice
    UNION ALL BY NAME SELECT 'cpi_headline' AS dataset_id, * FROM cpi_headline
    UNION ALL BY NAME SELECT 'cpi_state' AS dataset_id, * FROM cpi_state
), dated AS (
    SELECT *, trim(state, ' ') AS state_name,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS day
    FROM delivered
)
SELECT *, CASE WHEN series_type <> 'level' THEN 'unknown_series'
               WHEN date IS NULL THEN 'missing_date'
               WHEN day IS NULL THEN 'bad_date'
               WHEN dataset_id = 'cpi_state' AND state IS NULL THEN 'missing_state'
               WHEN dataset_id <> 'fuelprice' AND "index" IS NULL THEN 'missing_index'
               WHEN "index" < 10 OR "index" > 500 THEN 'index_out_of_range' END AS reason
FROM dated
