-- The outcome of landing for each feed.
-- uses: good_responses
WITH polled AS (
    SELECT market_id, dataset_id, last(response_id ORDER BY fetched_at, response_id) AS last_response
    FROM api_responses
    GROUP BY ALL
)
SELECT market_id, dataset_id,
       CASE WHEN dataset_id NOT IN ('fuelprice', 'cpi_headline', 'cpi_state') THEN 'unknown_dataset'
            WHEN response_id = last_response THEN 'refreshed'
            WHEN response_id <> last_response THEN 'kept_previous'
            ELSE 'failed' END AS status,
       response_id, n_records
FROM polled LEFT JOIN (FROM good_responses WHERE known AND age = 1) USING (market_id, dataset_id)
