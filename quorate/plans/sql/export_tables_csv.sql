SELECT 'roster' AS table_name, count(*) AS n_rows, count(DISTINCT roster) AS n_distinct,
       count(*) - count(member) AS n_nulls,
       coalesce(sum(length(concat(member, party))), 0)::BIGINT AS n_chars
FROM roster
UNION ALL
SELECT 'measure_committees', count(*), count(DISTINCT measure_committees), count(*) - count(committee),
       coalesce(sum(length(concat(measure_type, committee))), 0)::BIGINT
FROM measure_committees
UNION ALL
SELECT 'ballots', count(*), count(DISTINCT ballots), 0, coalesce(sum(length(member || vote)), 0)::BIGINT FROM ballots
UNION ALL
SELECT 'roll_results', count(*), count(DISTINCT roll_results), 0, coalesce(sum(length(outcome)), 0)::BIGINT
FROM roll_results
