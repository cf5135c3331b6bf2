WITH present AS (SELECT *, icu_sort_key(member, 'es') AS sort_key FROM $votes_view WHERE vote <> 'Ausente'),
rates AS (
    SELECT chamber_id, other.member, other.party, count(*) AS n_shared,
           count(*) FILTER (one.vote = other.vote) AS n_agreed
    FROM present one JOIN present other USING (chamber_id, measure_id, vote_date, roll_no)
    WHERE (one.sort_key, one.member) < (other.sort_key, other.member) AND one.party = 'MVC' AND other.party <> 'MVC'
    GROUP BY chamber_id, one.member, other.member, other.party
)
SELECT chamber_id, member, party,
       (max((20000 * n_agreed + n_shared) // (2 * n_shared)) * 0.01)::DECIMAL(5, 2) AS agreement_pct
FROM rates
GROUP BY ALL
