SELECT doc_id, page_no,
       CASE WHEN starts_with(lines[3], 'R. Conc. del S.') THEN 'RKS'
            WHEN starts_with(lines[3], 'R. del S.') THEN 'RS'
            WHEN starts_with(lines[3], 'P. del S.') THEN 'PS'
            WHEN starts_with(lines[3], 'R. C. del S.') THEN 'RCS'
            WHEN starts_with(lines[3], 'Nombramiento') THEN 'NM'
            WHEN starts_with(lines[3], 'P. de la C.') THEN 'PC'
            WHEN starts_with(lines[3], 'R. C. de la C.') THEN 'RCC'
            WHEN starts_with(lines[3], 'R. Conc. de la C.') THEN 'RKC' END AS measure_type,
       try_cast(regexp_extract(lines[3], '\d{4}') AS INT) AS measure_no,
       measure_type || ' ' || measure_no AS identifier,
       measure_type || printf('%04d', measure_no) AS padded_identifier
FROM $document_pages
WHERE is_sheet
