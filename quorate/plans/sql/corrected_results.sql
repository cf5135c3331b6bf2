SELECT chamber_id, measure_id, vote_date, roll_no, outcome FROM roll_results
UNION ALL
SELECT min(chamber_id), measure_id, vote_date, roll_no, outcome
FROM $built_results ANTI JOIN roll_results USING (measure_id, vote_date, roll_no, outcome)
GROUP BY ALL
