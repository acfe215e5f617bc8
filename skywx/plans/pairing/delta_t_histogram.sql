SELECT *, pairs / sum(pairs) OVER city AS share,
       sum(pairs) OVER (city ORDER BY bin_start_s DESC) / sum(pairs) OVER city AS share_from_here
FROM (SELECT ciudad, (floor(deltaT / 60) * 60)::INT AS bin_start_s, count(*) AS pairs FROM $pairs GROUP BY ALL)
WINDOW city AS (PARTITION BY ciudad)
