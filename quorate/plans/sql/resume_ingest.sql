WITH listed AS (
    SELECT entry.chamber_id, sitting_date, min(fetched_at) AS listed_at
    FROM $index_entries entry JOIN index_pages USING (page_id)
    WHERE ok
    GROUP BY ALL
)
SELECT chamber_id, sitting_date, doc_id,
       CASE WHEN greatest(listed_at, fetched_at) < '2023-01-01' THEN 1 ELSE 2 END AS run_no,
       count(line_no) AS n_ballots
FROM listed JOIN $editions USING (chamber_id, sitting_date) LEFT JOIN $sheet_ballots USING (doc_id)
WHERE edition_no = 1
GROUP BY ALL
