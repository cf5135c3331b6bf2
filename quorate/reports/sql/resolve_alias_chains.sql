WITH RECURSIVE moves AS (FROM name_aliases WHERE spelling <> member),
paths AS (
    SELECT chamber_id, spelling, [spelling] AS path FROM name_aliases
    UNION ALL
    SELECT paths.chamber_id, paths.spelling, list_append(path, moves.member)
    FROM paths JOIN moves ON moves.chamber_id = paths.chamber_id AND moves.spelling = path[-1]
    WHERE NOT list_contains(path, moves.member)
), ended AS (
    FROM paths WHERE NOT EXISTS (FROM moves WHERE moves.chamber_id = paths.chamber_id AND moves.spelling = path[-1])
)
SELECT chamber_id, spelling, path[-1] AS final_member, (len(path) - 1)::INT AS n_steps,
       (SELECT count(*) FROM staged_ballots line
        WHERE line.chamber_id = fix.chamber_id AND line.member = fix.spelling) AS n_lines
FROM name_aliases fix LEFT JOIN ended USING (chamber_id, spelling)
