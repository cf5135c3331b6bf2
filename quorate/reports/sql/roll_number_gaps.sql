WITH missing AS (
    SELECT chamber_id, vote_date, unnest(range(1, highest)) AS number
    FROM (SELECT chamber_id, vote_date, max(roll_no) AS highest FROM ballots GROUP BY ALL)
    EXCEPT SELECT chamber_id, vote_date, roll_no FROM ballots
)
SELECT chamber_id, vote_date, min(number)::INT AS first_missing, max(number)::INT AS last_missing,
       count(*)::INT AS n_missing
FROM (SELECT *, number - row_number() OVER (PARTITION BY chamber_id, vote_date ORDER BY number) AS run FROM missing)
GROUP BY chamber_id, vote_date, run
