SELECT id_customer, id_theater_hall, count(*) / sum(count(*)) OVER (PARTITION BY id_theater_hall) AS share
FROM ticket_show JOIN tickets USING (id_ticket, price_ticket, id_show)
WHERE id_theater = id_theater_company GROUP BY id_customer, id_theater_hall
