SELECT DISTINCT chamber_id, measure_id, vote_date, roll_no, outcome FROM $enriched_lines
