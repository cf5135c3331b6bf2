SELECT measure_id, term, measure_type, measure_no, committee, count(*) FILTER (is_old) AS n_before,
       count(*) FILTER (NOT is_old) AS n_after
FROM (SELECT *, true AS is_old FROM measure_committees UNION ALL BY NAME SELECT *, false AS is_old FROM $built_measures)
GROUP BY ALL
