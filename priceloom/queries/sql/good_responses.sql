-- Successful responses whose body is a non-empty JSON array. In each feed, age 1 is the newest.
WITH measured AS (
    SELECT *, json_array_length(if(json_valid(body), body, 'null'))::BIGINT AS n_records FROM api_responses
)
SELECT *, row_number() OVER (PARTITION BY market_id, dataset_id ORDER BY fetched_at DESC, response_id DESC) AS age,
       dataset_id IN ('fuelprice', 'cpi_headline', 'cpi_state') AS known
FROM measured
WHERE http_status < 400 AND n_records > 0
