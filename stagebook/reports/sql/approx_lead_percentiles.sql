WITH paid AS (
    SELECT *, (dat - paid_on)::INTEGER AS lead_days
    FROM ticket_show JOIN (
        SELECT id_ticket, price_ticket, id_show, id_theater AS id_theater_company, min(dat) AS paid_on
        FROM payment_date GROUP BY ALL
    ) USING (id_ticket, price_ticket, id_show, id_theater_company)
)
SELECT id_theater_company, count(*) AS seats, quantile_disc(lead_days, 0.50) AS p50,
       quantile_disc(lead_days, 0.90) AS p90, quantile_disc(lead_days, 0.99) AS p99
FROM paid GROUP BY ROLLUP (id_theater_company) HAVING seats > 0
