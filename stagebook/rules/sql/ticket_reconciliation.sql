WITH payments AS (
    SELECT id_ticket, price_ticket, id_show, id_theater, count(*) AS n, min(dat) AS first_paid
    FROM payment_date GROUP BY ALL
), seats AS (
    SELECT id_ticket, price_ticket, id_show, id_theater_company AS id_theater,
           count(*) AS n, min(dat) AS first_performance
    FROM ticket_show GROUP BY ALL
)
SELECT id_ticket, price_ticket, id_show, id_theater, (id_customer IS NOT NULL)::BIGINT AS n_tickets,
       coalesce(payments.n, 0) AS n_payments, coalesce(seats.n, 0) AS n_seats, first_paid, first_performance
FROM tickets
FULL JOIN payments USING (id_ticket, price_ticket, id_show, id_theater)
FULL JOIN seats USING (id_ticket, price_ticket, id_show, id_theater)
WHERE NOT (n_tickets = 1 AND n_payments = 1 AND n_seats = 1)
