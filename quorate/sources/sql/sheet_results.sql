WITH located AS (
    SELECT *, list_position([starts_with(line, 'Resultado') FOR line IN lines[3:]], true) + 2 AS result_at
    FROM $document_pages
    WHERE is_sheet
), phrases AS (
    SELECT doc_id, page_no, lines[result_at] AS result_line,
           regexp_replace(lines[result_at + 1], '[\s\v\x85\pZ]', ' ', 'g') AS date_line,
           regexp_extract(date_line, '(\d{1,2}) de ([\pL\pM\pN_]+) de (\d{4})', ['d', 'm', 'y']) AS phrase
    FROM located
)
SELECT doc_id, page_no,
       nullif(regexp_extract(result_line, 'Aprobada|Confirmado|Recibido|Derrotado|Derrotada'), '') AS outcome,
       CASE WHEN starts_with(date_line, 'votada') THEN 0
            ELSE try_cast(regexp_extract(date_line, 'en la votación número (\d+)', 1) AS INT) END AS roll_no,
       try_cast(phrase.y || '-' || month_no || '-' || phrase.d AS DATE) AS vote_date
FROM phrases LEFT JOIN $spanish_months ON phrase.m = month_name
