SELECT unnest(names) AS month_name, generate_subscripts(names, 1) AS month_no
FROM (SELECT ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
              'noviembre', 'diciembre'] AS names)
