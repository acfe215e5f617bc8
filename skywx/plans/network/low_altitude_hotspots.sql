WITH RECURSIVE dense AS MATERIALIZED (
    SELECT {'y': floor(lat * 32)::INT, 'x': CASE WHEN lon = 180 THEN -5760 ELSE floor(lon * 32)::INT END} AS cell,
           count(*) AS positions, sum(alt_baro) AS altitudes
    FROM aircraft_positions
    WHERE alt_baro < 3000 AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY cell
    HAVING count(*) >= 3
),
touching AS MATERIALIZED (
    SELECT a.cell AS source, b.cell AS target
    FROM dense a JOIN dense b ON abs(a.cell.y - b.cell.y) <= 1 AND abs(a.cell.x - b.cell.x) IN (0, 1, 11519)
),
linked(cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT cell, target FROM linked JOIN touching ON source = other
)
SELECT name.y AS cell_y, name.x AS cell_x, count(*) AS cells, sum(positions)::BIGINT AS positions,
       sum(altitudes) / sum(positions) AS mean_alt
FROM dense JOIN (SELECT cell, min(other) AS name FROM linked GROUP BY cell) USING (cell)
GROUP BY name
