WITH checked AS (
    SELECT chamber_id, line_id, member IS NULL AS member_null, vote IS NULL AS vote_null,
           measure_type IS NULL AS measure_type_null, measure_no IS NULL AS measure_no_null,
           roll_no IS NULL AS roll_no_null,
           vote_date IS NULL AS vote_date_null, outcome IS NULL AS outcome_null,
           length(measure_type) > 3 AS measure_type_length,
           measure_no NOT BETWEEN -32768 AND 32767 AS measure_no_range,
           roll_no NOT BETWEEN -32768 AND 32767 AS roll_no_range
    FROM staged_ballots
)
SELECT chamber_id, rule, count(*) FILTER (broken) AS n_rows, min(line_id) FILTER (broken) AS first_line_id
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (chamber_id, line_id))))
GROUP BY ALL
