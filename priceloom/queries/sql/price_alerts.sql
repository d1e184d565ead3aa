-- Every distinct implausible price that was ever delivered.
-- uses: usable_rows
SELECT DISTINCT *, if(price_rm < 1, 'low', 'high') AS side
FROM (
    SELECT market_id, day AS price_date, unnest(['ron97', 'diesel']) AS fuel, unnest([ron97, diesel]) AS price_rm
    FROM usable_rows
)
WHERE price_rm < 1 OR price_rm > 8
