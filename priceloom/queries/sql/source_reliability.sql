-- How each known feed's polls ended.
-- uses: good_responses
SELECT r.market_id, r.dataset_id, count(age) AS n_good, count(*) - count(r.http_status) AS n_unanswered,
       count(*) FILTER (r.http_status >= 400) AS n_error_status,
       count(*) FILTER (r.http_status < 400) - count(age) AS n_bad_body,
       max(r.fetched_at) AS last_poll, max(g.fetched_at) AS last_good,
       (epoch_us(max(r.fetched_at)) - epoch_us(max(g.fetched_at))) / 3600000000 AS hours_behind
FROM api_responses r LEFT JOIN good_responses g ON g.response_id = r.response_id
WHERE r.dataset_id IN ('fuelprice', 'cpi_headline', 'cpi_state')
GROUP BY ALL
