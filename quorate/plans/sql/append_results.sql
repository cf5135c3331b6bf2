SELECT measure_id, vote_date, roll_no, outcome, bool_and(built) AS is_new,
       count(*) OVER (PARTITION BY measure_id, vote_date, roll_no) AS n_outcomes
FROM (SELECT *, false AS built FROM roll_results UNION ALL BY NAME SELECT *, true AS built FROM $built_results)
GROUP BY measure_id, vote_date, roll_no, outcome
