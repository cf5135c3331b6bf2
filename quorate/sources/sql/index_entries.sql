-- SQL has no HTML parser; patterns stand in for one, and need every row and cell to be closed.
WITH bodies AS (
    SELECT page_id, chamber_id,
           regexp_extract_all(regexp_extract(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
                                             '(?is)<tbody>(.*)</tbody>', 1),
                              '(?is)<tr[^>]*>(.*?)</tr>', 1) AS table_rows
    FROM index_pages
    WHERE status = 200
), split AS (
    SELECT page_id, chamber_id, generate_subscripts(table_rows, 1)::INT AS row_no,
           regexp_extract_all(replace(unnest(table_rows), '&oacute;', 'ó'), '(?is)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM bodies
), linked AS (
    SELECT *, regexp_extract_all(cells[1], '(?is)<a [^>]*>.*?</a>') AS links,
           regexp_extract(regexp_replace(links[1], '<[^>]*>', '', 'g'),
                          '(\d{1,2}) de (\pL+) de (\d{4})$', ['d', 'm', 'y']) AS phrase
    FROM split
), read AS (
    SELECT *, try_cast(phrase.y || '-' || month_no || '-' || phrase.d AS DATE) AS listed_date,
           try_cast(regexp_extract(cells[2], '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT) AS listed_no,
           len(cells) >= 4 AND len(links) = 1 AND listed_date IS NOT NULL AND listed_no IS NOT NULL AS ok
    FROM linked LEFT JOIN $spanish_months ON phrase.m = month_name
)
SELECT page_id, row_no, chamber_id, ok,
       CASE WHEN ok THEN listed_date END AS sitting_date,
       CASE WHEN ok THEN 'https://' || host || regexp_extract(links[1], '(?i)href=["'']([^"'']*)', 1) END AS pdf_url,
       CASE WHEN ok THEN listed_no END AS index_no,
       CASE WHEN ok THEN cells[3] END AS assembly,
       CASE WHEN ok THEN cells[4] END AS session_label
FROM read LEFT JOIN chambers USING (chamber_id)
