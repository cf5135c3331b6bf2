-- The names below hide the stored tables, so that the reports read what was built from the sheets.
WITH staged_ballots AS MATERIALIZED (SELECT *, NULL AS line_id, NULL AS received_at FROM $ingest_sittings),
measure_committees AS MATERIALIZED (FROM $built_measures),
roll_results AS MATERIALIZED (FROM $built_results),
ballots AS MATERIALIZED (FROM $built_ballots)
SELECT 'absence_ranking' AS report, chamber_id, member AS subject, party, absences::DECIMAL(20, 2) AS figure
FROM $absence_ranking
UNION ALL SELECT 'member_affinity', chamber_id, member, party, agreement_pct FROM $member_affinity
UNION ALL SELECT 'committee_affinity', chamber_id, committee, party, agreement_pct FROM $committee_affinity
