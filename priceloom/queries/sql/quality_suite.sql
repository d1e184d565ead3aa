-- The post-load checks of an undamaged warehouse.
-- uses: feed_rows, clean_fuel_price, clean_cpi_national, clean_cpi_state, dim_date, dim_state
-- uses: fact_cpi_national, fact_cpi_state, cpi_yoy_national, series_month_gaps
WITH checks(check_name, at_least, at_most) AS (
    VALUES ('rows_clean_fuel_price', 400, NULL), ('rows_clean_cpi_national', 5000, NULL),
           ('rows_clean_cpi_state', 30000, NULL), ('rows_fact_cpi_state', 30000, NULL),
           ('rows_cpi_yoy_national', 5000, NULL), ('states', 16, 16), ('fresh', 1, NULL), ('unmapped', 0, 0),
           ('unique_fuel', 0, 0), ('unique_national', 0, 0), ('unique_state', 0, 0), ('index_range', 0, 0),
           ('price_range', 0, 0), ('yoy_range', 0, 0), ('orphans', 0, 0), ('gaps', 0, 0)
), counted(check_name, market_id) AS (
    SELECT 'rows_clean_fuel_price', market_id FROM clean_fuel_price
    UNION ALL SELECT 'rows_clean_cpi_national', market_id FROM clean_cpi_national
    UNION ALL SELECT 'rows_clean_cpi_state', market_id FROM clean_cpi_state
    UNION ALL SELECT 'rows_fact_cpi_state', market_id FROM fact_cpi_state
    UNION ALL SELECT 'rows_cpi_yoy_national', market_id FROM cpi_yoy_national
    UNION ALL SELECT 'states', market_id FROM dim_state
    UNION ALL SELECT 'fresh', market_id FROM fact_cpi_national WHERE year(date_key) >= 2026
    UNION ALL SELECT 'unmapped', market_id FROM clean_cpi_national ANTI JOIN divisions USING (division_code)
    UNION ALL SELECT 'unique_fuel', market_id FROM clean_fuel_price
              GROUP BY market_id, price_date HAVING count(*) > 1
    UNION ALL SELECT 'unique_national', market_id FROM clean_cpi_national
              GROUP BY market_id, month_date, division_code HAVING count(*) > 1
    UNION ALL SELECT 'unique_state', market_id FROM clean_cpi_state
              GROUP BY market_id, month_date, state_name, division_code HAVING count(*) > 1
    UNION ALL SELECT 'index_range', market_id FROM fact_cpi_national WHERE cpi_index < 10 OR cpi_index > 500
    UNION ALL SELECT 'price_range', market_id FROM clean_fuel_price
              WHERE least(ron97_rm, diesel_rm) < 1 OR greatest(ron97_rm, diesel_rm) > 8
    UNION ALL SELECT 'yoy_range', market_id FROM cpi_yoy_national WHERE abs(yoy_pct) > 40
    UNION ALL SELECT 'orphans', market_id FROM fact_cpi_state
              WHERE state_key NOT IN (SELECT state_key FROM dim_state)
                 OR date_key NOT IN (SELECT date_key FROM dim_date)
                 OR division_code NOT IN (SELECT division_code FROM divisions)
    UNION ALL SELECT 'gaps', market_id FROM series_month_gaps
              WHERE dataset_id = 'cpi_headline' AND division_code = 'overall'
), totals AS (
    SELECT check_name, market_id, count(*) AS n FROM counted GROUP BY ALL
), expected AS (
    SELECT market_id, unnest((SELECT list(checks) FROM checks), recursive := true)
    FROM (SELECT DISTINCT market_id FROM feed_rows)
)
SELECT market_id, check_name, coalesce(n, 0) AS observed,
       observed BETWEEN at_least AND coalesce(at_most, observed) AS passed
FROM expected LEFT JOIN totals USING (market_id, check_name)
