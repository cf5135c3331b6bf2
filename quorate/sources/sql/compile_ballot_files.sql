WITH files AS (
    SELECT file_id, chamber_id, file_name,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM ballot_files
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) || ',' AS line, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT *, [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM numbered
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),){7}')
), records AS (
    SELECT record.chamber_id, record.file_name, map(header.fields, record.fields) AS field
    FROM split record JOIN split header USING (file_id)
    WHERE record.line_no > 1 AND header.line_no = 1
      AND list_has_all(header.fields, ['votante', 'voto', 'tipo', 'número', 'votación', 'fecha', 'resultado'])
)
SELECT chamber_id, file_name, field['votante'] AS member, field['voto'] AS vote, field['tipo'] AS measure_type,
       try_cast(regexp_extract(field['número'], '^[+-]?\d+$') AS INT) AS measure_no,
       try_cast(regexp_extract(field['votación'], '^[+-]?\d+$') AS INT) AS roll_no,
       try_cast(regexp_extract(field['fecha'], '^\d{4}-\d\d-\d\d$') AS DATE) AS vote_date,
       field['resultado'] AS outcome
FROM records
WHERE (measure_no IS NULL) = (field['número'] IS NULL) AND (roll_no IS NULL) = (field['votación'] IS NULL)
  AND (vote_date IS NULL) = (field['fecha'] IS NULL)
