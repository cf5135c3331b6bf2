WITH tabled AS (
    SELECT doc_id, page_no,
           list_position([ends_with(line, 'Voto') FOR line IN lines], true) AS header_at,
           list_position([starts_with(line, 'Certifico correcto') FOR line IN list_reverse(lines)], true) AS from_end,
           lines[header_at + 1 : len(lines) - coalesce(from_end, 0)] AS ballot_lines
    FROM $document_pages
    WHERE is_sheet
), split AS (
    SELECT *, [regexp_split_to_array(line, '[\s\v\x85\pZ]{2,}') FOR line IN ballot_lines] AS ballots FROM tabled
)
SELECT doc_id, page_no, measure_type, measure_no, roll_no, vote_date, outcome, ballots,
       CASE WHEN measure_type IS NULL THEN 'measure_type'
            WHEN measure_no IS NULL THEN 'measure_no'
            WHEN outcome IS NULL THEN 'outcome'
            WHEN roll_no IS NULL THEN 'roll_no'
            WHEN vote_date IS NULL THEN 'vote_date'
            WHEN header_at IS NULL THEN 'no_header'
            WHEN list_contains([len(fields) FOR fields IN ballots], 1) THEN 'ballot_line' END AS reason
FROM split JOIN $sheet_measures USING (doc_id, page_no) JOIN $sheet_results USING (doc_id, page_no)
