-- The fields and JSON types in all good responses.
-- uses: good_responses
WITH elements AS (
    SELECT market_id, dataset_id, fetched_at, unnest(json_extract(body, '$[*]')) AS element FROM good_responses
), fields AS (
    SELECT *, unnest(json_keys(element)) AS field_name, lower(unnest(json_type(element, '$.*'))) AS kind
    FROM elements
    WHERE json_type(element) = 'OBJECT'
)
SELECT dataset_id, field_name,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
           AS json_type,
       count(*) AS n_values, count(DISTINCT market_id) AS n_markets, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
