SELECT doc_id, page_no, chamber_id, sitting_date, reason
FROM $judged_sheets JOIN sitting_docs USING (doc_id)
WHERE reason IS NOT NULL
