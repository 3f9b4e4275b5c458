WITH popular AS (
    SELECT id_show, id_theater, count(DISTINCT id_customer) AS customers
    FROM (SELECT id_show, id_theater_company AS id_theater FROM representation WHERE year(dat) = 2022)
    LEFT JOIN tickets USING (id_show, id_theater) GROUP BY ALL
)
SELECT id_customer, id_show, id_theater
FROM (FROM popular, (SELECT DISTINCT id_customer FROM tickets))
ANTI JOIN tickets USING (id_customer, id_show, id_theater)
QUALIFY row_number() OVER (PARTITION BY id_customer ORDER BY customers DESC, id_show, id_theater) <= 5
