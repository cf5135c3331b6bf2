SELECT chamber_id, measure_id, vote_date, roll_no,
       string_agg(CASE WHEN vote IS NULL THEN '-' WHEN vote = 'A favor' THEN 'Y' WHEN vote = 'En contra' THEN 'N'
                       WHEN vote = 'Abstenido' THEN 'B' WHEN vote = 'Ausente' THEN 'X' ELSE 'O' END,
                  '' ORDER BY member) AS codes
FROM (SELECT DISTINCT chamber_id, measure_id, vote_date, roll_no FROM ballots)
JOIN (SELECT DISTINCT chamber_id, member FROM ballots) USING (chamber_id)
LEFT JOIN ballots USING (chamber_id, measure_id, vote_date, roll_no, member)
GROUP BY ALL
