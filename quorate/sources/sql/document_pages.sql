WITH pages AS (
    SELECT doc_id, unnest(pieces) AS page, generate_subscripts(pieces, 1)::INT AS page_no
    FROM (SELECT doc_id, string_split(text, chr(12)) AS pieces FROM sitting_docs WHERE text IS NOT NULL)
), split AS (
    SELECT doc_id, page_no,
           [regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR line IN string_split(page, chr(10))] AS stripped
    FROM pages
)
SELECT doc_id, page_no, [line FOR line IN stripped IF line <> ''] AS lines,
       coalesce(lines[2] = 'Resultado de la Votación para la Medida', false) AS is_sheet
FROM split
