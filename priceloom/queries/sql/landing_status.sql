-- Each known feed's current snapshot and its numbers of good and bad responses.
-- uses: good_responses
SELECT r.market_id, r.dataset_id, max(g.response_id) FILTER (age = 1) AS response_id, max(g.fetched_at) AS fetched_at,
       max(n_records) FILTER (age = 1) AS n_records, count(age) AS n_good, count(*) - count(age) AS n_bad
FROM api_responses r LEFT JOIN good_responses g ON g.response_id = r.response_id
WHERE r.dataset_id IN ('fuelprice', 'cpi_headline', 'cpi_state')
GROUP BY ALL
