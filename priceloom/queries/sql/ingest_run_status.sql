-- Each market's feeds after an ingest of the responses before October 2026, and after one of the rest.
-- uses: good_responses
WITH polls AS (
    SELECT market_id, dataset_id, fetched_at, response_id,
           if(epoch(fetched_at) < epoch(DATE '2026-10-01'), 1, 2) AS polled_in,
           response_id IN (SELECT response_id FROM good_responses) AS good
    FROM api_responses
), feeds AS (
    SELECT run_number, market_id, dataset_id,
           coalesce(last(good ORDER BY fetched_at, response_id) FILTER (polled_in = run_number), false) AS refreshed,
           count(*) FILTER (good AND polled_in <= run_number) = 0 AS missing
    FROM (SELECT DISTINCT market_id FROM polls)
    CROSS JOIN range(1, 3) runs(run_number)
    CROSS JOIN (VALUES ('fuelprice'), ('cpi_headline'), ('cpi_state')) owed(dataset_id)
    LEFT JOIN polls USING (market_id, dataset_id)
    GROUP BY run_number, market_id, dataset_id
)
SELECT run_number, market_id, count(*) FILTER (refreshed) AS n_refreshed,
       count(*) FILTER (NOT refreshed AND NOT missing) AS n_kept, count(*) FILTER (missing) AS n_missing,
       coalesce(list(dataset_id ORDER BY dataset_id) FILTER (missing), []) AS missing_datasets,
       bool_or(bool_or(missing)) OVER (PARTITION BY run_number) AS run_failed
FROM feeds GROUP BY run_number, market_id
