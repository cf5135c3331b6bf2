SELECT chamber_id, member, party, count(*) AS n_ballots, count(*) FILTER (vote = 'Ausente') AS absences,
       max(vote_date) FILTER (vote = 'Ausente') AS last_absent
FROM $party_ballots
WHERE party IS NOT NULL
GROUP BY ALL
