WITH nodes AS (
    SELECT chamber_id, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.*')) AS node
    FROM bill_responses
    WHERE status = 200
), read AS (
    SELECT chamber_id, regexp_extract_all(node ->> 'identifier', '[^\s\v\x85\pZ]+') AS words,
           node ->> '$.sources[0].url' AS url
    FROM nodes
    WHERE json_array_length(node, '$.sources') = 1
)
SELECT DISTINCT chamber_id, words[1] AS measure_type, try_cast(regexp_extract(words[2], '^\d+$') AS INT) AS measure_no,
       try_cast(regexp_extract(url, '\d+$') AS BIGINT) AS measure_id
FROM read
WHERE measure_no IS NOT NULL AND measure_id IS NOT NULL
