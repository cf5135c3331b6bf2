SELECT DISTINCT chamber_id, sitting_date, member, vote, measure_type, measure_no, roll_no, vote_date, outcome
FROM $sheet_ballots JOIN sitting_docs USING (doc_id)
