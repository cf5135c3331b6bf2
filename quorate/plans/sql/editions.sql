SELECT chamber_id, sitting_date, doc_id, fetched_at, row_number() OVER in_time AS edition_no,
       lag(doc_id) OVER in_time AS previous_doc_id, lead(doc_id) OVER in_time IS NULL AS is_last
FROM sitting_docs
WHERE text IS NOT NULL
WINDOW in_time AS (PARTITION BY chamber_id, sitting_date ORDER BY fetched_at, doc_id)
