-- The names below hide the stored tables, so that the view reads what the two loads leave in a store.
WITH lines AS MATERIALIZED (
    (WITH ballot_files AS (FROM main.ballot_files WHERE written_at < '2023-01-01'),
     staged_ballots AS MATERIALIZED (SELECT *, NULL AS line_id, NULL AS received_at FROM $compile_ballot_files)
     SELECT *, 1 AS load_no FROM $enriched_lines)
    UNION ALL
    (WITH staged_ballots AS MATERIALIZED (SELECT *, NULL AS line_id, NULL AS received_at FROM $compile_ballot_files)
     SELECT *, 2 FROM $enriched_lines)
), measure_committees AS (
    SELECT DISTINCT measure_id, measure_type, measure_no, committee FROM lines WHERE load_no = 2
), roll_results AS (
    SELECT measure_id, vote_date, roll_no, outcome, first(chamber_id ORDER BY load_no, chamber_id) AS chamber_id
    FROM lines GROUP BY ALL
), undisputed AS (
    FROM (SELECT DISTINCT load_no, chamber_id, measure_id, vote_date, roll_no, member, vote FROM lines)
    QUALIFY count(*) OVER (PARTITION BY load_no, measure_id, vote_date, roll_no, member) = 1
), ballots AS (
    FROM undisputed QUALIFY load_no = min(load_no) OVER (PARTITION BY measure_id, vote_date, roll_no, member)
)
FROM $votes_view
