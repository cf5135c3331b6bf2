SELECT chamber_id, sitting_date, member, vote, measure_type, measure_no, roll_no, vote_date, outcome
FROM (SELECT DISTINCT chamber_id, sitting_date FROM $index_entries WHERE ok)
JOIN $editions USING (chamber_id, sitting_date)
JOIN $sheet_ballots USING (doc_id)
WHERE edition_no = 1
