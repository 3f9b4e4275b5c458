WITH pairs AS (
    SELECT title.label_show AS show_label, producer.label_theater AS company_label,
           seat.dat, seat.price_ticket, ticket.label_ticket
    FROM tickets ticket
    JOIN shows title USING (id_show, id_theater)
    JOIN theater_company producer USING (id_theater)
    JOIN ticket_show seat USING (id_ticket, id_show)
    WHERE seat.id_theater_company = ticket.id_theater
)
SELECT show_label, company_label, dat, price_ticket, count(*) AS n_tickets FROM pairs GROUP BY ALL
