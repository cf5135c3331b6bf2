SELECT coalesce(stored.chamber_id, line.chamber_id) AS chamber_id, measure_id, vote_date, roll_no, member,
       coalesce(line.vote, stored.vote) AS vote
FROM $repaired_ballots AS stored
FULL JOIN (FROM $enriched_lines
           QUALIFY row_number() OVER (PARTITION BY measure_id, vote_date, roll_no, member
                                      ORDER BY received_at DESC, line_id DESC) = 1) line
USING (measure_id, vote_date, roll_no, member)
