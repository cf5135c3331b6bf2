SELECT chamber_id, committee, b_member AS member, b_party AS party,
       (max((20000 * n_agreed + n_shared) // (2 * n_shared)) * 0.01)::DECIMAL(5, 2) AS agreement_pct
FROM $pair_agreement_by_committee
WHERE a_party = 'MVC' AND b_party <> 'MVC'
GROUP BY ALL
ORDER BY chamber_id, committee NULLS LAST, agreement_pct DESC, member
