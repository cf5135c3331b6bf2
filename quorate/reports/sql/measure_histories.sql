WITH standing AS (
    FROM roll_results
    QUALIFY row_number() OVER (PARTITION BY chamber_id, measure_id, vote_date, roll_no
                               ORDER BY loaded_at DESC, outcome) = 1
)
SELECT chamber_id, measure_id, count(*) AS n_roll_calls, min(vote_date) AS first_date, max(vote_date) AS last_date,
       count(*) FILTER (outcome IN ('Derrotado', 'Derrotada')) AS n_defeats,
       last(outcome ORDER BY vote_date, roll_no) AS final_outcome,
       n_defeats > 0 AND final_outcome NOT IN ('Derrotado', 'Derrotada') AS revived
FROM standing
GROUP BY chamber_id, measure_id
