WITH RECURSIVE nodes AS (SELECT DISTINCT ciudad FROM airports),
origins AS (SELECT ciudad AS origin FROM nodes WHERE ciudad IN ('Barcelona', 'Girona', 'Tarragona')),
links AS MATERIALIZED $handovers,
walks(origin, ciudad, hops) AS (
    SELECT origin, origin, 0 FROM origins
    UNION
    SELECT origin, target, hops + 1 FROM walks JOIN links ON source = ciudad WHERE hops < (SELECT count(*) FROM nodes)
)
SELECT origin, ciudad, min(hops)::INT AS hops
FROM (SELECT * FROM origins, nodes) LEFT JOIN walks USING (origin, ciudad)
GROUP BY ALL
