SELECT chamber_id, measure_type, measure_no, vote_date, roll_no, member, vote, outcome, line_id,
       count(*) OVER ballot AS n_deliveries
FROM $valid_lines
WINDOW ballot AS (PARTITION BY chamber_id, measure_type, measure_no, vote_date, roll_no, member)
QUALIFY row_number() OVER (ballot ORDER BY received_at DESC, line_id DESC) = 1
