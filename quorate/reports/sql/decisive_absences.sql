WITH leaning AS (
    SELECT *, sum((vote = 'A favor')::INT - (vote = 'En contra')::INT)
                  OVER (PARTITION BY chamber_id, measure_id, vote_date, roll_no, party) AS lean
    FROM $party_ballots
), counted AS (
    SELECT chamber_id, measure_id, vote_date, roll_no, count(*) FILTER (vote = 'A favor') AS n_yes,
           count(*) FILTER (vote = 'En contra') AS n_no,
           count(party) FILTER (vote = 'Ausente' AND lean > 0) AS added_yes,
           count(party) FILTER (vote = 'Ausente' AND lean < 0) AS added_no
    FROM leaning
    GROUP BY ALL
)
SELECT *, n_yes + added_yes > n_no + added_no AS would_carry FROM counted WHERE would_carry <> (n_yes > n_no)
