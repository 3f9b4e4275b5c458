SELECT id_theater, id_show, count(*) AS n_tickets, count(DISTINCT id_customer) AS audience
FROM tickets GROUP BY ROLLUP (id_theater, id_show) HAVING n_tickets > 0
