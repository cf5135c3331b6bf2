SELECT doc_id, page_no, line_no, fields[1] AS member, fields[2] AS vote,
       measure_type, measure_no, roll_no, vote_date, outcome
FROM (SELECT *, unnest(ballots) AS fields, generate_subscripts(ballots, 1)::INT AS line_no
      FROM $judged_sheets
      WHERE reason IS NULL)
