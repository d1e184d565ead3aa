-- The known states that are present and missing in each of a market's months.
-- uses: cpi_yoy_state
WITH present AS (
    SELECT DISTINCT market_id, state_name, date_trunc('month', month_date)::DATE AS month_date, true AS delivered
    FROM cpi_yoy_state
), expected AS (
    SELECT market_id, state_name, month_date
    FROM (SELECT market_id, state_name, min(month_date) AS first_month FROM present GROUP BY ALL)
    JOIN (SELECT DISTINCT market_id, month_date FROM present) USING (market_id)
    WHERE month_date >= first_month
)
SELECT market_id, month_date, count(delivered) AS n_present, count(*) - count(delivered) AS n_missing,
       coalesce(list(state_name ORDER BY state_name) FILTER (delivered IS NULL), []) AS missing_states
FROM expected LEFT JOIN present USING (market_id, state_name, month_date)
GROUP BY ALL
