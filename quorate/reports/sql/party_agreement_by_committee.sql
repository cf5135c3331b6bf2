-- Each rate is rounded up in its 26th place, so a mean that lies exactly half way is not pulled below it.
SELECT chamber_id, committee, b_party AS party, count(*) AS n_pairs,
       (((20000 * sum((n_agreed * unit + n_shared - 1) // n_shared) + sum(unit))
           // (2 * sum(unit)))::INT * 0.01)::DECIMAL(5, 2)
           AS agreement_pct
FROM (SELECT *, 100000000000000000000000000::HUGEINT AS unit FROM $pair_agreement_by_committee)
WHERE a_party = 'MVC' AND b_party <> 'MVC'
GROUP BY ALL
