WITH sides AS (FROM $party_ballots WHERE vote IN ('A favor', 'En contra')),
compared AS (
    SELECT chamber_id, measure_id, vote_date, roll_no, party, one.member,
           count(*) FILTER (one.vote = other.vote) AS alike,
           count(*) FILTER (one.vote <> other.vote) AS unlike
    FROM sides one JOIN sides other USING (chamber_id, measure_id, vote_date, roll_no, party)
    WHERE one.member <> other.member
    GROUP BY ALL
)
SELECT chamber_id, member, party, count(*) AS n_tested, count(*) FILTER (unlike > alike) AS n_against,
       ((20000 * (n_tested - n_against) + n_tested) // (2 * n_tested) * 0.01)::DECIMAL(5, 2) AS loyalty_pct
FROM compared
WHERE alike <> unlike
GROUP BY chamber_id, member, party
