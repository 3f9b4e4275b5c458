SELECT id_customer, count(*) AS n_tickets, avg(price_ticket) AS mean_price, count(DISTINCT id_theater) AS n_companies
FROM tickets GROUP BY ALL
