SELECT DISTINCT measure_id, 2021::SMALLINT AS term, measure_type, measure_no, committee FROM $enriched_lines
