WITH parties AS (
    SELECT chamber_id, measure_id, vote_date, roll_no, sum(if(vote = 'A favor', 1, -1)) AS margin
    FROM $party_ballots
    WHERE vote IN ('A favor', 'En contra') AND party IS NOT NULL
    GROUP BY chamber_id, measure_id, vote_date, roll_no, party
    QUALIFY rank() OVER (PARTITION BY chamber_id, measure_id, vote_date, roll_no ORDER BY count(*) DESC, party) <= 2
), roll_calls AS (
    SELECT chamber_id, year(vote_date)::INT AS year, min(margin) < 0 AND max(margin) > 0 AS clashed
    FROM parties
    GROUP BY chamber_id, measure_id, vote_date, roll_no
    HAVING count(*) = 2
)
SELECT chamber_id, year, count(*) AS n_roll_calls, count(*) FILTER (clashed) AS n_party_line,
       ((20000 * n_party_line + n_roll_calls) // (2 * n_roll_calls) * 0.01)::DECIMAL(5, 2) AS party_line_pct
FROM roll_calls
GROUP BY chamber_id, year
