-- The months for which both the transport and the RON97 change are known.
-- uses: transport_vs_fuel
SELECT * EXCLUDE (ron95_rm) FROM transport_vs_fuel WHERE transport_cpi_yoy_pct + ron97_yoy_pct IS NOT NULL
