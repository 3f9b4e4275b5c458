SELECT id_theater, label_theater AS company_label, min(dat) AS first_unsold_date
FROM representation ANTI JOIN ticket_show USING (id_theater_hall, dat)
JOIN theater_company ON id_theater = id_theater_hall
WHERE id_theater IN (SELECT id_theater FROM theater_hall)
GROUP BY ALL
