WITH days AS (
    SELECT chamber_id, member, vote_date, bool_and(vote = 'Ausente') AS missed, count(*) AS n_ballots,
           row_number() OVER (PARTITION BY chamber_id, member ORDER BY vote_date) AS day_no
    FROM ballots
    GROUP BY chamber_id, member, vote_date
)
SELECT chamber_id, member, min(vote_date) AS first_date, max(vote_date) AS last_date, count(*) AS n_days,
       sum(n_ballots)::BIGINT AS n_roll_calls
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY chamber_id, member ORDER BY vote_date) AS run
      FROM days WHERE missed)
GROUP BY chamber_id, member, run
HAVING n_days >= 2
