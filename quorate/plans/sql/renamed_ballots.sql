-- The ballots after a repair by the rows of "corrections", which the enclosing statement defines.
WITH proposed AS MATERIALIZED (FROM ballots LEFT JOIN corrections USING (chamber_id, member)),
claims AS (
    SELECT *, count(*) AS n_claims
    FROM (SELECT measure_id, vote_date, roll_no, unnest([member, corrected_member]) AS corrected_member FROM proposed)
    GROUP BY ALL
)
SELECT chamber_id, measure_id, vote_date, roll_no, if(n_claims = 1, corrected_member, member) AS member, vote
FROM proposed LEFT JOIN claims USING (measure_id, vote_date, roll_no, corrected_member)
