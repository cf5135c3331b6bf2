SELECT chamber_id, measure_id, measure_page_url || '?rid=' || measure_id AS measure_url, count(page_id) AS n_attempts,
       first(status ORDER BY fetched_at DESC, page_id DESC) AS last_status
FROM (SELECT DISTINCT chamber_id, measure_id FROM $resolve_bill_sources)
LEFT JOIN chambers USING (chamber_id)
LEFT JOIN measure_pages USING (measure_id)
GROUP BY ALL
HAVING count(*) FILTER (status = 200 AND html IS NOT NULL) = 0
