SELECT chamber_id, week_start, count(*) FILTER (NOT late) AS n_ballots,
       count(*) FILTER (NOT late AND vote = 'Ausente') AS n_absent, count(*) FILTER (late) AS n_late
FROM (SELECT *, date_trunc('week', vote_date)::DATE AS week_start, loaded_at >= week_start + 21 AS late FROM ballots)
GROUP BY ALL
