WITH bought AS (
    SELECT id_ticket, price_ticket, id_show, id_theater, id_customer, year(min(dat))::INTEGER AS year
    FROM tickets JOIN payment_date USING (id_ticket, price_ticket, id_show, id_theater) GROUP BY ALL
), cohorts AS (
    SELECT id_theater, id_customer, min(year) AS cohort_year,
           count(*) OVER (PARTITION BY id_theater, min(year)) AS cohort_size
    FROM bought GROUP BY id_theater, id_customer
)
SELECT id_theater, cohort_year, year, count(DISTINCT id_customer) AS customers, count(*) AS n_tickets,
       sum(price_ticket) AS takings, customers / cohort_size AS retention
FROM bought JOIN cohorts USING (id_theater, id_customer) GROUP BY id_theater, cohort_year, year, cohort_size
