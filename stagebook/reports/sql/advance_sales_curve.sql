WITH paid AS (
    SELECT *, (dat - paid_on)::INTEGER AS lead_days
    FROM ticket_show JOIN (
        SELECT id_ticket, price_ticket, id_show, id_theater AS id_theater_company, min(dat) AS paid_on
        FROM payment_date GROUP BY ALL
    ) USING (id_ticket, price_ticket, id_show, id_theater_company)
)
SELECT DISTINCT id_theater_company, lead_days,
       count(*) OVER (PARTITION BY id_theater_company, lead_days) AS seats,
       count(*) OVER (PARTITION BY id_theater_company ORDER BY lead_days DESC) AS seats_so_far,
       cume_dist() OVER (PARTITION BY id_theater_company ORDER BY lead_days DESC) AS share_so_far
FROM paid
