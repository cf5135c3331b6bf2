WITH days AS (
    SELECT chamber_id, member, vote_date, bool_and(vote = 'Ausente') AS all_missed,
           bool_or(vote = 'Ausente') AS any_missed
    FROM ballots
    GROUP BY ALL
)
SELECT chamber_id, member, count(vote_date) AS n_days, count(*) FILTER (all_missed) AS whole_days,
       count(*) FILTER (any_missed AND NOT all_missed) AS part_days,
       max(vote_date) FILTER (NOT all_missed) AS last_present
FROM (SELECT DISTINCT chamber_id, member FROM roster WHERE member IS NOT NULL) LEFT JOIN days USING (chamber_id, member)
GROUP BY ALL
