WITH days AS (
    SELECT chamber_id, member, vote_date, count(*) AS n_all, avg((vote = 'Ausente')::INT) AS rate
    FROM ballots GROUP BY ALL
), committee_days AS (
    SELECT chamber_id, member, vote_date, committee, count(*) AS n, count(*) FILTER (vote = 'Ausente') AS n_absent
    FROM ballots
    JOIN (SELECT DISTINCT measure_id, committee FROM measure_committees WHERE committee IS NOT NULL) USING (measure_id)
    GROUP BY ALL
)
SELECT chamber_id, member, committee, sum(n_absent)::BIGINT AS n_stepped_out, sum(n * rate) AS expected,
       n_stepped_out - expected AS excess,
       round(excess / nullif(sqrt(sum(n * rate * (1 - rate) * (n_all - n) / (n_all - 1))), 0), 6) AS z
FROM committee_days JOIN days USING (chamber_id, member, vote_date)
WHERE rate > 0 AND rate < 1
GROUP BY chamber_id, member, committee
HAVING n_stepped_out >= 2 AND z >= 2
