-- Change against the same date a year before, beside the change against twelve readings before.
-- uses: state_readings
WITH compared AS (
    SELECT r.market_id, r.state_name, r.division_code, r.month_date, r.cpi_index,
           round(100 * (r.cpi_index / b.cpi_index - 1), 2) AS yoy_pct, r.yoy_pct AS row_yoy_pct
    FROM state_readings r
    LEFT JOIN state_readings b
      ON b.market_id = r.market_id AND b.state_name = r.state_name AND b.division_code = r.division_code
     AND year(b.month_date) = year(r.month_date) - 1 AND strftime(b.month_date, '%m%d') = strftime(r.month_date, '%m%d')
)
SELECT *, yoy_pct IS DISTINCT FROM row_yoy_pct AS differs FROM compared
