SELECT incoming.*,
       CASE WHEN stored.vote = incoming.vote THEN 'present'
            WHEN stored.vote IS NOT NULL THEN 'stored_conflict'
            WHEN count(*) OVER (PARTITION BY measure_id, vote_date, roll_no, member) > 1 THEN 'batch_conflict'
            ELSE 'inserted' END AS status
FROM $built_ballots incoming LEFT JOIN ballots AS stored USING (measure_id, vote_date, roll_no, member)
