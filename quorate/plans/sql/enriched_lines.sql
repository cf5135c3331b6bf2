SELECT line.chamber_id, measure_id, measure_type, measure_no::SMALLINT AS measure_no, committee, vote_date,
       roll_no::SMALLINT AS roll_no, outcome, coalesce(fix.member, line.member) AS member, vote, line_id, received_at
FROM $valid_lines line
JOIN $resolve_bill_sources USING (chamber_id, measure_type, measure_no)
JOIN $extract_committee_referrals USING (measure_id)
LEFT JOIN name_aliases fix ON fix.chamber_id = line.chamber_id AND fix.spelling = line.member
