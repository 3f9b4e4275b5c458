WITH RECURSIVE links AS (
    SELECT id_theater_company AS here, id_theater_hall AS there FROM representation
    UNION SELECT id_theater_hall, id_theater_company FROM representation
    UNION SELECT id_theater, id_theater FROM theater_hall
), reached(id_theater, here) AS (
    SELECT here, here FROM links
    UNION
    SELECT id_theater, there FROM reached JOIN links USING (here)
)
SELECT id_theater, min(here) AS circuit, count(*) AS circuit_size FROM reached GROUP BY ALL
