SELECT chamber_id, measure_id, vote_date, roll_no, member, vote, party, district,
       measure_type, measure_no, committees, outcome
FROM ballots
JOIN roster USING (chamber_id, member)
JOIN (SELECT measure_id, measure_type, measure_no, list(committee ORDER BY committee NULLS LAST) AS committees
      FROM measure_committees
      GROUP BY ALL) USING (measure_id)
JOIN roll_results USING (chamber_id, measure_id, vote_date, roll_no)
