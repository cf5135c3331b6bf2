WITH crossing AS (FROM $pair_agreement WHERE a_party <> b_party),
directed AS (
    SELECT chamber_id, a_member, a_party, b_member, b_party, n_shared, n_agreed FROM crossing
    UNION ALL SELECT chamber_id, b_member, b_party, a_member, a_party, n_shared, n_agreed FROM crossing
)
SELECT chamber_id, a_party AS focus_party, b_member AS member, b_party AS party, a_member AS closest_member,
       ((20000 * n_agreed + n_shared) // (2 * n_shared) * 0.01)::DECIMAL(5, 2) AS agreement_pct
FROM directed
QUALIFY row_number() OVER (PARTITION BY chamber_id, a_party, b_member, b_party
                           ORDER BY n_agreed / n_shared DESC, a_member) = 1
