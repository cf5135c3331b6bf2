SELECT chamber_id, party, year(vote_date)::INT AS year, count(*) AS n_roll_calls,
       count(*) FILTER (n_yes > 0 AND n_no > 0) AS n_split, avg(abs(n_yes - n_no) / (n_yes + n_no)) AS cohesion
FROM (SELECT chamber_id, measure_id, vote_date, roll_no, party, count(*) FILTER (vote = 'A favor') AS n_yes,
             count(*) FILTER (vote = 'En contra') AS n_no
      FROM $party_ballots
      GROUP BY ALL)
WHERE party IS NOT NULL AND n_yes + n_no >= 2
GROUP BY ALL
