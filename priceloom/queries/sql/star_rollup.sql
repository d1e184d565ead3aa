-- Index statistics at three levels of detail.
-- uses: state_readings
SELECT market_id, division_code, level, if(level = 'year', NULL, r.state_name) AS state_name, year(month_date) AS year,
       if(level = 'state_quarter', concat('Q', quarter(month_date)), NULL) AS quarter, division_name,
       count(*) AS n_readings, avg(cpi_index) AS mean_index, min(cpi_index) AS min_index, max(cpi_index) AS max_index
FROM (SELECT *, unnest(['state_quarter', 'state_year', 'year']) AS level FROM state_readings) r
GROUP BY ALL
