SELECT *, n_yes - n_no AS margin, rank() OVER (PARTITION BY chamber_id ORDER BY abs(n_yes - n_no)) AS closeness_rank
FROM (SELECT chamber_id, measure_id, vote_date, roll_no, count(*) FILTER (vote = 'A favor') AS n_yes,
             count(*) FILTER (vote = 'En contra') AS n_no, count(*) FILTER (vote = 'Abstenido') AS n_abstain,
             count(*) FILTER (vote = 'Ausente') AS n_absent, count(*) - n_yes - n_no - n_abstain - n_absent AS n_other
      FROM ballots
      GROUP BY chamber_id, measure_id, vote_date, roll_no)
