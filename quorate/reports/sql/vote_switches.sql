SELECT chamber_id, measure_id, vote_date, roll_no, member, vote, lag(vote_date) OVER in_time AS previous_date,
       lag(roll_no) OVER in_time AS previous_roll_no
FROM ballots
WHERE vote IN ('A favor', 'En contra')
WINDOW in_time AS (PARTITION BY chamber_id, measure_id, member ORDER BY vote_date, roll_no)
QUALIFY vote <> lag(vote) OVER in_time
