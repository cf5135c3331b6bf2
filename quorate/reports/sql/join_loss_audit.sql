WITH counted AS (
    SELECT chamber_id,
           (SELECT count(*) FROM roster r WHERE r.chamber_id = b.chamber_id AND r.member = b.member) AS seats,
           (SELECT count(DISTINCT (measure_type, measure_no)) FROM measure_committees m
            WHERE m.measure_id = b.measure_id) AS numbers,
           (SELECT count(*) FROM roll_results r
            WHERE r.chamber_id = b.chamber_id AND r.measure_id = b.measure_id AND r.vote_date = b.vote_date
              AND r.roll_no = b.roll_no) AS outcomes
    FROM ballots b
)
SELECT chamber_id, count(*) AS n_ballots, count(*) FILTER (seats = 0) AS no_member,
       count(*) FILTER (numbers = 0) AS no_measure,
       count(*) FILTER (outcomes = 0) AS no_result, count(*) FILTER (seats * numbers * outcomes = 0) AS n_lost,
       count(*) FILTER (seats * numbers * outcomes > 1) AS n_multiplied,
       sum(seats * numbers * outcomes)::BIGINT AS view_rows
FROM counted
GROUP BY ALL
