-- National readings that are more than a factor of 1.25 away from the last one that wasn't a spike.
-- uses: national_readings
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT market_id, division_code, month_date, n, cpi_index, lag(n) OVER history IS NULL AS is_first,
           lead(cpi_index) OVER history AS next_index, lead(cpi_index, 2) OVER history AS later_index
    FROM national_readings
    WINDOW history AS (PARTITION BY market_id, division_code ORDER BY month_date)
), walk AS (
    SELECT *, NULL::DOUBLE AS previous_index, 'first' AS kind FROM steps WHERE is_first
    UNION ALL
    SELECT s.*, level,
           CASE WHEN level <= 1.25 * s.cpi_index AND s.cpi_index <= 1.25 * level THEN 'steady'
                WHEN level <= 1.25 * s.next_index AND s.next_index <= 1.25 * level THEN 'spike'
                WHEN level <= 1.25 * s.later_index AND s.later_index <= 1.25 * level THEN 'spike'
                WHEN w.kind = 'steady' AND s.cpi_index <= 1.25 * s.next_index AND s.next_index <= 1.25 * s.cpi_index
                    THEN 'level_shift'
                ELSE 'unconfirmed' END
    FROM (SELECT *, if(kind = 'spike', previous_index, cpi_index) AS level FROM walk) w
    JOIN steps s ON s.market_id = w.market_id AND s.division_code = w.division_code AND s.n = w.n + 1
)
SELECT market_id, division_code, month_date, previous_index, cpi_index, next_index, kind
FROM walk WHERE kind NOT IN ('first', 'steady')
