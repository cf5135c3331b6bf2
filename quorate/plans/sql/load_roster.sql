SELECT chamber_id, member, party, district, count(*) AS copies,
       CASE WHEN member IS NULL THEN 'no_name'
            WHEN count(*) OVER (PARTITION BY chamber_id, member) > 1 THEN 'conflict'
            ELSE 'loaded' END AS status
FROM roster
GROUP BY chamber_id, member, party, district
