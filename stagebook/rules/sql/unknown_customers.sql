SELECT id_ticket, price_ticket, id_show, id_theater, id_customer, 'unknown_customer' AS rule, -20000 AS error_code
FROM tickets ANTI JOIN theater_customer USING (id_customer)
