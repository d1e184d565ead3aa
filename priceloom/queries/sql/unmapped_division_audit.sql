-- Clean rows whose division isn't listed.
-- uses: index_readings
SELECT dataset_id, market_id, division_code, count(*) AS n_clean_rows,
       min(month_date) AS first_date, max(month_date) AS last_date
FROM index_readings ANTI JOIN divisions USING (division_code)
GROUP BY ALL
