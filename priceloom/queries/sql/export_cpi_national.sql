-- The lines of the national extract.
-- uses: cpi_yoy_national
SELECT * FROM cpi_yoy_national WHERE yoy_pct IS NOT NULL
