SELECT measure_id, unnest(list_distinct(committees)) AS committee, page_id FROM $current_page_committees
