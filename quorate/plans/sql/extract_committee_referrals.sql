SELECT measure_id, generate_subscripts(committees, 1)::INT AS position, unnest(committees) AS committee
FROM $current_page_committees
