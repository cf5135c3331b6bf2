WITH referred AS (
    SELECT *, count(*) OVER (PARTITION BY committee) AS n
    FROM (SELECT DISTINCT measure_id, committee FROM measure_committees WHERE committee IS NOT NULL)
)
SELECT one.committee AS committee_a, other.committee AS committee_b, count(*) AS n_both, one.n AS n_a, other.n AS n_b,
       count(*) * (SELECT count(DISTINCT measure_id) FROM referred) / (one.n * other.n) AS lift
FROM referred one JOIN referred other USING (measure_id)
WHERE one.committee < other.committee
GROUP BY one.committee, other.committee, one.n, other.n
