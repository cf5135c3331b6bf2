FROM ballots
LEFT JOIN (SELECT chamber_id, member, min(party) AS party FROM roster GROUP BY ALL) USING (chamber_id, member)
