SELECT chamber_id, committee, count(DISTINCT measure_id) AS n_measures,
       count(DISTINCT (measure_id, vote_date, roll_no)) AS n_roll_calls,
       count(DISTINCT (measure_id, vote_date, roll_no)) FILTER (defeated) AS n_defeats,
       avg((vote = 'Ausente')::INT) AS absence_rate
FROM ballots
LEFT JOIN (SELECT DISTINCT measure_id, committee FROM measure_committees WHERE committee IS NOT NULL) USING (measure_id)
LEFT JOIN (SELECT DISTINCT chamber_id, measure_id, vote_date, roll_no, true AS defeated
           FROM roll_results
           WHERE outcome IN ('Derrotado', 'Derrotada')) USING (chamber_id, measure_id, vote_date, roll_no)
GROUP BY ALL
