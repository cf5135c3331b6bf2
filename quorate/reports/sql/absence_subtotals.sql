SELECT (3 - grouping(chamber_id) - grouping(party) - grouping(year))::INT AS depth, chamber_id, party, year,
       count(*) AS n_ballots, count(*) FILTER (vote = 'Ausente') AS n_absent,
       count(DISTINCT (chamber_id, member)) FILTER (vote = 'Ausente') AS n_absentees,
       ((20000 * n_absent + n_ballots) // (2 * n_ballots) * 0.01)::DECIMAL(5, 2) AS absence_pct
FROM (SELECT *, year(vote_date)::INT AS year FROM $party_ballots)
GROUP BY ROLLUP (chamber_id, party, year)
HAVING n_ballots > 0
