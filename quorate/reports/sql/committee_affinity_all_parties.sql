WITH crossing AS (FROM $pair_agreement_by_committee WHERE a_party <> b_party),
directed (chamber_id, committee, focus_party, party, n_shared, n_agreed) AS (
    SELECT chamber_id, committee, a_party, b_party, n_shared, n_agreed FROM crossing
    UNION ALL SELECT chamber_id, committee, b_party, a_party, n_shared, n_agreed FROM crossing
), summed AS (
    SELECT chamber_id, committee, focus_party, party, count(*) AS n_pairs, sum(unit) AS whole,
           sum((n_agreed * unit + n_shared - 1) // n_shared) AS part
    FROM (SELECT *, 100000000000000000000000000::HUGEINT AS unit FROM directed)
    GROUP BY ALL
)
SELECT * EXCLUDE (whole, part), (((20000 * part + whole) // (2 * whole))::INT * 0.01)::DECIMAL(5, 2) AS agreement_pct
FROM summed
QUALIFY row_number() OVER (PARTITION BY chamber_id, committee, focus_party ORDER BY agreement_pct DESC, party) = 1
