-- Calendar headline inflation as first known and as finally revised.
-- uses: usable_rows
WITH fetches AS (
    SELECT * FROM usable_rows WHERE dataset_id = 'cpi_headline' AND division = 'overall'
), readings AS (
    SELECT market_id, day, min(fetched_at) AS first_seen, first("index" ORDER BY fetched_at, place) AS first_index,
           arg_min("index", place) AS final_index
    FROM fetches
    GROUP BY ALL
), changes AS (
    SELECT r.market_id, r.day AS month_date, first_seen,
           round(100 * (first_index / arg_min(b."index", place) FILTER (fetched_at <= first_seen) - 1), 2)
               AS first_yoy_pct,
           round(100 * (final_index / arg_min(b."index", place) - 1), 2) AS final_yoy_pct
    FROM readings r
    LEFT JOIN fetches b
      ON b.market_id = r.market_id AND year(b.day) = year(r.day) - 1
     AND strftime(b.day, '%m%d') = strftime(r.day, '%m%d')
    GROUP BY r.market_id, r.day, first_seen, first_index, final_index
)
SELECT *, round(final_yoy_pct - first_yoy_pct, 2) AS revision_pp FROM changes
