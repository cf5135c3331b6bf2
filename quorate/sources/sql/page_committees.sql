-- SQL has no HTML parser; patterns stand in for one, and need each event to be on a line of its own.
WITH marked AS (
    SELECT page_id, measure_id, fetched_at,
           regexp_extract(replace(replace(replace(replace(html, '&oacute;', 'ó'), '&aacute;', 'á'),
                                          '&#241;', 'ñ'), '&nbsp;', ' '),
                          'DataGridItemSyle">.*?<div>(?:<b>)?Comisión\(es\):.*?</div>(<div>.*?</div>|</div>)', 1)
               AS next_part
    FROM measure_pages
    WHERE status = 200 AND html IS NOT NULL
), named AS (
    SELECT *, regexp_extract_all(regexp_replace(next_part, '<p>.*?</p>', '', 'g'),
                                 'class="smalltxt">([^<]*)<', 1) AS names
    FROM marked
)
SELECT page_id, measure_id, fetched_at, [trim(name) FOR name IN names IF trim(name) <> ''] AS committees,
       next_part = '</div>' AS breaks_off
FROM named
