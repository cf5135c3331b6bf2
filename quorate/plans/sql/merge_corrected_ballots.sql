SELECT measure_id, vote_date, roll_no, member, line_id, line.vote, stored.vote AS old_vote,
       CASE WHEN stored.vote IS NULL THEN 'inserted'
            WHEN stored.vote = line.vote THEN 'unchanged'
            ELSE 'updated' END AS action
FROM $enriched_lines line LEFT JOIN ballots AS stored USING (measure_id, vote_date, roll_no, member)
QUALIFY row_number() OVER (PARTITION BY measure_id, vote_date, roll_no, member
                           ORDER BY received_at DESC, line_id DESC) = 1
