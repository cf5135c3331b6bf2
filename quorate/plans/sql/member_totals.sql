SELECT chamber_id, member, n_ballots, coalesce(n_view_rows, 0) AS n_view_rows, coalesce(missed, 0) AS absences
FROM (SELECT chamber_id, member, count(*) AS n_ballots FROM ballots GROUP BY ALL)
LEFT JOIN (SELECT chamber_id, member, count(*) AS n_view_rows FROM $votes_view GROUP BY ALL) USING (chamber_id, member)
LEFT JOIN (SELECT chamber_id, member, sum(absences)::BIGINT AS missed FROM $absence_ranking GROUP BY ALL)
USING (chamber_id, member)
