SELECT table_name, measure_id, vote_date, roll_no, key_text, count(*) FILTER (stored) AS n_stored,
       count(*) FILTER (NOT stored) AS n_incoming
FROM (SELECT 'ballots' AS table_name, measure_id, vote_date, roll_no, member AS key_text, true AS stored FROM ballots
      UNION ALL SELECT 'ballots', measure_id, vote_date, roll_no, member, false FROM $built_ballots
      UNION ALL SELECT 'results', measure_id, vote_date, roll_no, outcome, true FROM roll_results
      UNION ALL SELECT 'results', measure_id, vote_date, roll_no, outcome, false FROM $built_results)
GROUP BY ALL
HAVING count(*) > 1
