SELECT chamber_id, committee, a_member, a_party, b_member, b_party, count(*) AS n_shared,
       count(*) FILTER (agree) AS n_agreed, n_agreed / n_shared AS rate
FROM (SELECT *, unnest(committees) AS committee FROM $view_pairs)
GROUP BY chamber_id, committee, a_member, a_party, b_member, b_party
