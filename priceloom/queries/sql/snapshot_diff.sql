-- Figures that differ between each feed's last two good responses.
-- uses: response_records
WITH counted AS (
    SELECT *
    FROM response_records
    QUALIFY max(age) OVER (PARTITION BY market_id, dataset_id) = 2
        AND position = max(position) OVER (PARTITION BY market_id, dataset_id, age, date, state, division, series_type)
), figures AS (
    SELECT *, unnest(['index', 'ron95', 'ron97', 'diesel']) AS measure,
           unnest(["index", ron95, ron97, diesel]) AS figure
    FROM counted
), paired AS (
    SELECT market_id, dataset_id, date, state, division, series_type, measure,
           max(figure) FILTER (age = 2) AS old_value, max(figure) FILTER (age = 1) AS new_value
    FROM figures
    GROUP BY ALL
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END
           AS change_type
FROM paired
WHERE old_value IS DISTINCT FROM new_value
