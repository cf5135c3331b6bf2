WITH profiles (table_name, column_name, facts) AS (
    SELECT 'roster', * FROM (UNPIVOT (
        SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0'
        FROM roster
    ) ON *)
    UNION ALL SELECT 'measure_committees', * FROM (UNPIVOT (
        SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0'
        FROM measure_committees
    ) ON *)
    UNION ALL SELECT 'ballots', * FROM (UNPIVOT (
        SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0'
        FROM ballots
    ) ON *)
    UNION ALL SELECT 'roll_results', * FROM (UNPIVOT (
        SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0'
        FROM roll_results
    ) ON *)
    UNION ALL SELECT 'votes_view', * FROM (UNPIVOT (
        SELECT (typeof(first(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0'
        FROM $votes_view
    ) ON *)
)
SELECT table_name, column_name,
       CASE facts[1] WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                     WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(facts[1]) END AS data_type,
       facts[2] AS n_rows, facts[2] - facts[3] AS n_nulls, facts[4] AS n_distinct
FROM profiles
