WITH pairs AS (
    SELECT id_show, id_theater_company AS id_theater
    FROM representation p JOIN ticket_show USING (id_show, id_theater_company)
    WHERE p.dat BETWEEN '2012-02-29' AND '2018-04-17'
), totals AS (
    SELECT id_show, label_show AS show_label, label_theater AS company_label, count(*) AS ticket_pairs
    FROM pairs JOIN shows USING (id_show, id_theater) JOIN theater_company USING (id_theater) GROUP BY ALL
)
SELECT (row_number() OVER (
           ORDER BY ticket_pairs DESC, id_show, show_label NULLS LAST, company_label NULLS LAST))::INTEGER AS place, *
FROM totals QUALIFY place <= 5
