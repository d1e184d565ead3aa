-- The lines of the state extract.
-- uses: cpi_yoy_state
SELECT * FROM cpi_yoy_state WHERE yoy_pct IS NOT NULL
