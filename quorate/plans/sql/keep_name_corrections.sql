-- Each stage hides the stored tables under their names, so that the totals read what it leaves in a store.
WITH lines AS MATERIALIZED (
    (WITH ballot_files AS (FROM main.ballot_files WHERE written_at < '2023-01-01'),
     name_aliases AS (FROM main.name_aliases WHERE false),
     staged_ballots AS MATERIALIZED (SELECT *, NULL AS line_id, NULL AS received_at FROM $compile_ballot_files)
     SELECT *, 1 AS load_no FROM $enriched_lines)
    UNION ALL
    (WITH staged_ballots AS MATERIALIZED (SELECT *, NULL AS line_id, NULL AS received_at FROM $compile_ballot_files)
     SELECT *, 2 FROM $enriched_lines)
), measures AS (
    SELECT DISTINCT load_no, measure_id, measure_type, measure_no, committee FROM lines
), results AS (
    SELECT measure_id, vote_date, roll_no, outcome, first(chamber_id ORDER BY load_no, chamber_id) AS chamber_id,
           min(load_no) AS first_load
    FROM lines GROUP BY ALL
), undisputed AS (
    FROM (SELECT DISTINCT chamber_id, measure_id, vote_date, roll_no, member, vote, load_no FROM lines)
    QUALIFY count(*) OVER (PARTITION BY load_no, measure_id, vote_date, roll_no, member) = 1
), loaded AS (
    SELECT * EXCLUDE (load_no) FROM undisputed WHERE load_no = 1
), repaired AS (
    WITH ballots AS (FROM loaded),
    corrections (chamber_id, member, corrected_member) AS (
        SELECT chamber_id, spelling, member FROM name_aliases WHERE spelling <> member
    )
    FROM $renamed_ballots
), reloaded AS (
    FROM repaired
    UNION ALL
    SELECT * EXCLUDE (load_no) FROM undisputed ANTI JOIN repaired USING (measure_id, vote_date, roll_no, member)
    WHERE load_no = 2
)
(WITH ballots AS (FROM loaded), roll_results AS (FROM results WHERE first_load = 1),
      measure_committees AS (FROM measures WHERE load_no = 1)
 SELECT 'loaded' AS stage, * FROM $member_totals)
UNION ALL
(WITH ballots AS (FROM repaired), roll_results AS (FROM results WHERE first_load = 1),
      measure_committees AS (FROM measures WHERE load_no = 1)
 SELECT 'repaired', * FROM $member_totals)
UNION ALL
(WITH ballots AS (FROM reloaded), roll_results AS (FROM results),
      measure_committees AS (FROM measures WHERE load_no = 2)
 SELECT 'reloaded', * FROM $member_totals)
