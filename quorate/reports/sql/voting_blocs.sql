WITH RECURSIVE links AS MATERIALIZED (FROM $directed_agreement
                                      WHERE n_shared >= 20 AND 100 * n_agreed >= 85 * n_shared),
reach AS (
    SELECT DISTINCT chamber_id, member AS origin, member FROM ballots
    UNION
    SELECT chamber_id, origin, partner FROM reach JOIN links USING (chamber_id, member)
)
SELECT chamber_id, origin AS member, min(reach.member) AS bloc, count(*) AS bloc_size
FROM reach
GROUP BY chamber_id, origin
