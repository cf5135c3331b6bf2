WITH service AS (
    SELECT chamber_id, member, min(vote_date) AS first_date, max(vote_date) AS last_date
    FROM ballots SEMI JOIN roster USING (chamber_id, member)
    GROUP BY ALL
), expected AS (
    SELECT chamber_id, measure_id, vote_date, roll_no, member, n_recorded
    FROM (SELECT chamber_id, measure_id, vote_date, roll_no, count(*) AS n_recorded FROM ballots GROUP BY ALL)
    JOIN service USING (chamber_id)
    WHERE vote_date BETWEEN first_date AND last_date
)
FROM expected ANTI JOIN ballots USING (chamber_id, measure_id, vote_date, roll_no, member)
