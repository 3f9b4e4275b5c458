WITH premieres AS (
    SELECT id_theater_company AS id_theater, id_show, id_theater_hall = id_theater_company AS home
    FROM representation QUALIFY rank() OVER (PARTITION BY id_show, id_theater_company ORDER BY dat) = 1
)
SELECT id_theater, label_theater AS company_label, count(DISTINCT id_show) AS n_shows,
       CASE WHEN bool_and(home) THEN 'always_home' WHEN bool_or(home) THEN 'mixed' ELSE 'always_away' END AS pattern
FROM premieres JOIN theater_company USING (id_theater) GROUP BY ALL
