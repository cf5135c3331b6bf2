FROM $page_committees
QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY fetched_at DESC, page_id DESC) = 1
