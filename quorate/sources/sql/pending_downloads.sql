SELECT entry.chamber_id, sitting_date, pdf_url, sitting_date || '.pdf' AS file_name
FROM $index_entries entry JOIN index_pages USING (page_id)
WHERE ok AND NOT EXISTS (FROM sitting_docs doc
                         WHERE doc.chamber_id = entry.chamber_id AND doc.sitting_date = entry.sitting_date)
QUALIFY row_number() OVER (PARTITION BY entry.chamber_id, sitting_date ORDER BY fetched_at, page_id, row_no) = 1
