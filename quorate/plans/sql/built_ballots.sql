SELECT DISTINCT chamber_id, measure_id, vote_date, roll_no, member, vote FROM $enriched_lines
