-- The records of each known feed's last two good responses.
-- uses: good_responses
WITH elements AS (
    SELECT market_id, dataset_id, age, unnest(range(n_records)) AS position,
           unnest(json_extract(body, '$[*]')) AS element
    FROM good_responses
    WHERE known AND age <= 2
), sent AS (
    SELECT *, json_extract(element, ['$.date', '$.state', '$.division', '$.series_type']) AS sent_texts,
           json_extract(element, ['$.index', '$.ron95', '$.ron97', '$.diesel']) AS sent_numbers
    FROM elements
), typed AS (
    SELECT *, [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN sent_texts] AS texts,
           [if(regexp_full_match(v::VARCHAR, '[-0-9].*|"[+-]?[0-9]+(\.[0-9]+)?"'), try_cast(v ->> '$' AS DOUBLE), NULL)
            FOR v IN sent_numbers] AS numbers,
           len([v FOR v IN sent_texts || sent_numbers IF json_type(v) <> 'NULL']) AS n_sent
    FROM sent
)
SELECT market_id, dataset_id, age, position,
       texts[1] AS date, texts[2] AS state, texts[3] AS division, texts[4] AS series_type,
       numbers[1] AS "index", numbers[2] AS ron95, numbers[3] AS ron97, numbers[4] AS diesel,
       json_type(element) IS DISTINCT FROM 'OBJECT' OR list_count(texts) + list_count(numbers) < n_sent AS malformed
FROM typed
