-- Each market's main findings and its number of failed checks.
-- uses: quality_suite, findings_report
SELECT market_id, latest_month, headline_yoy_pct, hottest_division, highest_state, ron97_rm, r, n_pairs, checks_failed
FROM (SELECT market_id, count(*) FILTER (NOT passed) AS checks_failed FROM quality_suite GROUP BY market_id)
LEFT JOIN findings_report USING (market_id)
