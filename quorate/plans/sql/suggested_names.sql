-- DuckDB counts edits in bytes, so the other characters of a pair first become capitals, which no folded name has.
SELECT chamber_id, member, first(listed ORDER BY distance, listed) AS corrected_member
FROM (SELECT chamber_id, voter.member, roster.member AS listed,
             lower(strip_accents(voter.member)) AS ours, lower(strip_accents(roster.member)) AS theirs,
             list_distinct(regexp_extract_all(ours || theirs, '[^\x00-\x7F]')) AS letters,
             coalesce(array_to_string(letters, ''), '') AS wide,
             levenshtein(translate(ours, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                         translate(theirs, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS distance
      FROM (SELECT DISTINCT chamber_id, member FROM ballots ANTI JOIN roster USING (chamber_id, member)) voter
      JOIN roster USING (chamber_id))
WHERE distance <= 2
GROUP BY chamber_id, member
