WITH sheets AS (
    SELECT chamber_id, vote_date, roll_no, min(sitting_date) AS held_in FROM $stream_sheet_ingest GROUP BY ALL
), files AS (
    SELECT chamber_id, file_name, try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) AS day
    FROM ballot_files WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
), first_records AS (
    SELECT chamber_id, file_name, min(vote_date) AS first_day FROM $compile_ballot_files GROUP BY ALL
), voted AS (
    SELECT chamber_id, vote_date, roll_no, 4 AS step FROM staged_ballots
    UNION ALL SELECT chamber_id, vote_date, roll_no, 5 FROM ballots
), seen (chamber_id, sitting_date, step) AS (
    SELECT chamber_id, sitting_date, 1 FROM $index_entries WHERE ok
    UNION ALL SELECT chamber_id, sitting_date, 2 FROM sitting_docs
    UNION ALL SELECT chamber_id, coalesce(day, first_day), 3 FROM files NATURAL LEFT JOIN first_records
    UNION ALL SELECT chamber_id, coalesce(held_in, vote_date), step FROM voted NATURAL LEFT JOIN sheets
)
SELECT chamber_id, sitting_date, count(*) FILTER (step = 1) AS n_listings, count(*) FILTER (step = 2) AS n_downloads,
       count(*) FILTER (step = 3) AS n_files, count(*) FILTER (step = 4) AS n_staged,
       count(*) FILTER (step = 5) AS n_stored,
       ['listed', 'downloaded', 'parsed', 'staged', 'stored'][max(step)] AS stage
FROM seen
WHERE sitting_date IS NOT NULL
GROUP BY chamber_id, sitting_date
