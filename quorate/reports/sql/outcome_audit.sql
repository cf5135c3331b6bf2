SELECT chamber_id, measure_id, vote_date, roll_no,
       CASE WHEN tally.n_yes IS NULL THEN 'no_ballots'
            WHEN announced IS NULL THEN 'no_result'
            WHEN len(announced) > 1 THEN 'several_outcomes'
            WHEN (announced[1] IN ('Derrotado', 'Derrotada')) = (margin > 0) THEN 'contradicted' END AS problem,
       coalesce(tally.n_yes, 0) AS n_yes, coalesce(tally.n_no, 0) AS n_no, coalesce(announced, []) AS outcomes
FROM $roll_call_tallies tally
FULL JOIN (SELECT chamber_id, measure_id, vote_date, roll_no, list(outcome ORDER BY outcome) AS announced
           FROM roll_results
           GROUP BY ALL) USING (chamber_id, measure_id, vote_date, roll_no)
WHERE problem IS NOT NULL
