SELECT DISTINCT chamber_id, member, vote_date, count(*) OVER period AS n_ballots,
       count(*) FILTER (vote = 'Ausente') OVER period AS n_absent, n_absent / n_ballots AS absence_rate
FROM ballots
WINDOW period AS (PARTITION BY chamber_id, member ORDER BY vote_date RANGE INTERVAL 89 DAYS PRECEDING)
