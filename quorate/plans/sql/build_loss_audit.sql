WITH fates AS (
    SELECT chamber_id, measure_type, measure_no,
           CASE WHEN line_id NOT IN (SELECT line_id FROM $valid_lines) THEN 'invalid'
                WHEN line_id IN (SELECT line_id FROM $enriched_lines) THEN 'kept'
                WHEN count(measure_id) = 0 THEN 'no_id'
                WHEN count(page_id) = 0 THEN 'no_page'
                ELSE 'no_committee' END AS fate
    FROM staged_ballots
    LEFT JOIN $resolve_bill_sources USING (chamber_id, measure_type, measure_no)
    LEFT JOIN $current_page_committees USING (measure_id)
    GROUP BY line_id, chamber_id, measure_type, measure_no
)
SELECT chamber_id, fate, count(*) AS n_lines, count(DISTINCT (measure_type, measure_no)) AS n_measures
FROM fates
GROUP BY ALL
