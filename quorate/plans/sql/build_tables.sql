SELECT table_name, chamber_id, measure_id, term, measure_type, measure_no, committee,
       vote_date, roll_no, outcome, member, vote
FROM (SELECT 'measures' AS table_name, * FROM $built_measures
      UNION ALL BY NAME SELECT 'results' AS table_name, * FROM $built_results
      UNION ALL BY NAME SELECT 'ballots' AS table_name, * FROM $built_ballots)
