SELECT chamber_id, member, count(*) AS n_votes, count(*) FILTER (vote = 'A favor' AND margin IN (1, 2)) AS n_carried,
       count(*) FILTER (vote = 'En contra' AND margin IN (0, -1)) AS n_blocked,
       ((20000 * (n_carried + n_blocked) + n_votes) // (2 * n_votes) * 0.01)::DECIMAL(5, 2) AS pivotal_pct
FROM ballots JOIN $roll_call_tallies USING (chamber_id, measure_id, vote_date, roll_no)
WHERE vote IN ('A favor', 'En contra')
GROUP BY chamber_id, member
