-- State facts against the dimensions as they stood at the start of 2026.
-- uses: usable_rows, clean_cpi_state
WITH known AS (
    SELECT * FROM usable_rows WHERE fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), facts AS (
    SELECT market_id,
           NOT EXISTS (FROM known k WHERE k.market_id = f.market_id AND k.state_name = f.state_name) AS stateless,
           NOT EXISTS (FROM known k WHERE k.day = f.month_date) AS undated,
           NOT EXISTS (FROM divisions d WHERE d.division_code = f.division_code) AS unlisted
    FROM clean_cpi_state f
)
SELECT market_id, count(*) AS n_facts, count(*) FILTER (stateless) AS no_state, count(*) FILTER (undated) AS no_date,
       count(*) FILTER (unlisted) AS no_division, count(*) FILTER (stateless OR undated OR unlisted) AS n_orphans
FROM facts
GROUP BY market_id
