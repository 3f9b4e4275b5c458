SELECT id_theater, host.label_theater AS company_label, dat, count(*) AS n_tickets
FROM theater_company host
JOIN theater_hall USING (id_theater)
JOIN ticket_show ON id_theater_hall = id_theater
WHERE budget >= 2000 GROUP BY ALL
