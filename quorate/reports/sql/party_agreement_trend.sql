WITH present AS (FROM $party_ballots WHERE vote <> 'Ausente' AND party IS NOT NULL),
months AS (
    SELECT chamber_id, least(one.party, other.party) AS party_a, greatest(one.party, other.party) AS party_b,
           date_trunc('month', vote_date)::DATE AS month, count(*) AS n_pairs,
           count(*) FILTER (one.vote = other.vote) AS n_agreed
    FROM present one JOIN present other USING (chamber_id, measure_id, vote_date, roll_no)
    WHERE one.member < other.member
    GROUP BY ALL
)
SELECT months.*, n_agreed / n_pairs AS rate, previous_rate
FROM months
LEFT JOIN (SELECT chamber_id, party_a, party_b, (month + INTERVAL 1 MONTH)::DATE AS month,
                  n_agreed / n_pairs AS previous_rate
           FROM months) USING (chamber_id, party_a, party_b, month)
