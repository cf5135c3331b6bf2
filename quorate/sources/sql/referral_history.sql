WITH fetches AS (
    SELECT measure_id, fetched_at, page_id, list_sort(list_distinct(committees)) AS committees
    FROM $page_committees
    WHERE NOT breaks_off
), changes AS (
    FROM fetches
    QUALIFY committees IS DISTINCT FROM lag(committees) OVER (PARTITION BY measure_id ORDER BY fetched_at, page_id)
)
SELECT measure_id, (row_number() OVER in_time)::INT AS version, committees, fetched_at AS valid_from,
       lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY measure_id ORDER BY fetched_at, page_id)
