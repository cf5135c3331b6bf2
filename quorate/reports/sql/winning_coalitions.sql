WITH parties AS (
    SELECT chamber_id, measure_id, vote_date, roll_no, party, count(*) FILTER (vote = 'A favor') AS n_yes,
           count(*) FILTER (vote = 'En contra') AS n_no
    FROM $party_ballots
    GROUP BY ALL
), carried AS (
    SELECT chamber_id, coalesce(string_agg(party, '+' ORDER BY party) FILTER (n_yes > n_no), '') AS coalition
    FROM parties
    GROUP BY chamber_id, measure_id, vote_date, roll_no
    HAVING sum(n_yes) > sum(n_no) AND sum(n_no) > 0
)
SELECT chamber_id, coalition, count(*) AS n_roll_calls, count(*) / sum(count(*)) OVER (PARTITION BY chamber_id) AS share
FROM carried
GROUP BY chamber_id, coalition
