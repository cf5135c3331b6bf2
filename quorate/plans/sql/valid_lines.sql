FROM staged_ballots
WHERE member IS NOT NULL AND vote IS NOT NULL AND vote_date IS NOT NULL AND outcome IS NOT NULL
  AND length(measure_type) <= 3 AND measure_no BETWEEN -32768 AND 32767 AND roll_no BETWEEN -32768 AND 32767
