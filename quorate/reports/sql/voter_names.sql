WITH corrected AS (
    SELECT line.chamber_id, coalesce(fix.member, line.member) AS member, line.member AS spelling
    FROM staged_ballots line
    LEFT JOIN name_aliases fix ON fix.chamber_id = line.chamber_id AND fix.spelling = line.member
    WHERE line.member IS NOT NULL
)
SELECT chamber_id, member, count(*) AS n_lines, count(DISTINCT spelling) AS n_spellings,
       EXISTS (FROM roster
               WHERE roster.chamber_id = corrected.chamber_id AND roster.member = corrected.member) AS in_roster
FROM corrected
GROUP BY chamber_id, member
