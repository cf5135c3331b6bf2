SELECT chamber_id, vote_date,
       count(*) FILTER (greatest(ballots.loaded_at, roll_results.loaded_at) < '2024-01-01') AS rows_before,
       count(*) AS rows_after
FROM ballots
JOIN roster USING (chamber_id, member)
JOIN (SELECT DISTINCT measure_id, measure_type, measure_no FROM measure_committees) USING (measure_id)
JOIN roll_results USING (chamber_id, measure_id, vote_date, roll_no)
GROUP BY ALL
