WITH content AS (SELECT * EXCLUDE (page_no, line_no) FROM $sheet_ballots),
steps AS (SELECT doc_id, previous_doc_id FROM $editions WHERE edition_no > 1),
later AS (SELECT steps.*, content.* EXCLUDE (doc_id) FROM steps JOIN content ON content.doc_id = steps.doc_id),
earlier AS (SELECT steps.*, content.* EXCLUDE (doc_id)
            FROM steps JOIN content ON content.doc_id = steps.previous_doc_id)
SELECT doc_id, previous_doc_id, 'added' AS change, * EXCLUDE (doc_id, previous_doc_id)
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT doc_id, previous_doc_id, 'removed', * EXCLUDE (doc_id, previous_doc_id) FROM (FROM earlier EXCEPT FROM later)
