SELECT id_theater_hall, list(DISTINCT id_customer) AS customers
FROM ticket_show JOIN tickets USING (id_ticket, price_ticket, id_show)
WHERE id_theater = id_theater_company GROUP BY ALL
