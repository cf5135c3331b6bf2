WITH built AS MATERIALIZED $built_measures
FROM built UNION ALL BY NAME FROM measure_committees ANTI JOIN built USING (measure_id)
