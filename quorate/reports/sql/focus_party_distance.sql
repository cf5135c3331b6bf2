WITH RECURSIVE links AS MATERIALIZED (FROM $directed_agreement
                                      WHERE n_shared >= 20 AND 100 * n_agreed >= 80 * n_shared),
persons AS (SELECT chamber_id, member, count(*) OVER (PARTITION BY chamber_id) AS n_persons
            FROM ballots GROUP BY chamber_id, member),
walks AS (
    SELECT *, 0 AS hops FROM persons SEMI JOIN (FROM roster WHERE party = 'MVC') USING (chamber_id, member)
    UNION
    SELECT chamber_id, partner, n_persons, hops + 1
    FROM walks JOIN links USING (chamber_id, member)
    WHERE hops < n_persons
), nearest AS (SELECT chamber_id, member, min(hops) AS hops FROM walks GROUP BY ALL),
steps AS (
    SELECT chamber_id, partner AS member, hops + 1 AS hops, min(nearest.member) AS via
    FROM nearest JOIN links USING (chamber_id, member)
    GROUP BY chamber_id, partner, nearest.hops
)
SELECT chamber_id, member, hops, via
FROM persons LEFT JOIN nearest USING (chamber_id, member) LEFT JOIN steps USING (chamber_id, member, hops)
