-- The winning rows of both index feeds, each with the twelfth reading before it and the change since then.
-- uses: usable_rows
WITH numbered AS (
    SELECT dataset_id, market_id, state_name, division AS division_code, day AS month_date,
           "index" AS cpi_index, fetched_at,
           row_number() OVER (PARTITION BY dataset_id, market_id, state_name, division ORDER BY day) AS n
    FROM usable_rows
    WHERE place = 1 AND dataset_id <> 'fuelprice'
)
SELECT r.*, b.month_date AS base_date, b.cpi_index AS base_index,
       round(100 * (r.cpi_index / b.cpi_index - 1), 2) AS yoy_pct
FROM numbered r
LEFT JOIN numbered b
  ON b.dataset_id = r.dataset_id AND b.market_id = r.market_id AND b.division_code = r.division_code
 AND b.state_name IS NOT DISTINCT FROM r.state_name AND b.n = r.n - 12
