WITH present AS (FROM ballots WHERE vote <> 'Ausente')
SELECT chamber_id, one.member, other.member AS partner, count(*) AS n_shared,
       count(*) FILTER (one.vote = other.vote) AS n_agreed
FROM present one JOIN present other USING (chamber_id, measure_id, vote_date, roll_no)
WHERE one.member <> other.member
GROUP BY ALL
