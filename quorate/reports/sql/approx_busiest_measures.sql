SELECT chamber_id, measure_id, count(*) AS est_ballots,
       (sum(count(*)) OVER (PARTITION BY chamber_id))::BIGINT AS chamber_ballots
FROM ballots
GROUP BY chamber_id, measure_id
QUALIFY 100 * est_ballots >= chamber_ballots
