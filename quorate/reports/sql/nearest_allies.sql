WITH parties AS (SELECT chamber_id, member, min(party) AS party FROM roster GROUP BY ALL)
SELECT chamber_id, member,
       (row_number() OVER (PARTITION BY chamber_id, member
                           ORDER BY n_agreed / n_shared DESC, n_shared DESC, partner))::INT AS ally_rank,
       partner AS ally, ally_party, n_shared, n_agreed / n_shared AS rate
FROM $directed_agreement
JOIN parties USING (chamber_id, member)
JOIN parties AS allies (chamber_id, partner, ally_party) USING (chamber_id, partner)
WHERE n_shared >= 20 AND party <> ally_party
QUALIFY ally_rank <= 3
