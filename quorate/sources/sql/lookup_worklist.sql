SELECT chamber_id, identifier, '_' || row_number() OVER (PARTITION BY chamber_id ORDER BY identifier) AS request_alias,
       jurisdiction, session_name
FROM (SELECT DISTINCT chamber_id, measure_type || ' ' || measure_no AS identifier FROM staged_ballots)
JOIN chambers USING (chamber_id)
WHERE identifier IS NOT NULL
