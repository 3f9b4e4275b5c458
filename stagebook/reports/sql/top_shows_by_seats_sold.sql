WITH totals AS (
    SELECT id_show, id_theater, label_show AS show_label, label_theater AS company_label, count(*) AS seats_sold
    FROM shows JOIN theater_company USING (id_theater) JOIN ticket_show USING (id_show)
    WHERE id_theater = id_theater_company AND dat BETWEEN '2012-02-29' AND '2018-04-17' GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY seats_sold DESC, id_show, id_theater))::INTEGER AS place, *
FROM totals QUALIFY place <= 5
