SELECT chamber_id, sitting_date, doc_id, member, vote, measure_type, measure_no, roll_no, vote_date, outcome
FROM $editions JOIN $sheet_ballots USING (doc_id)
WHERE is_last
