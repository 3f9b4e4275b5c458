WITH exported(table_name, dat, money) AS (
    SELECT 'representation', dat, global_price FROM representation
    UNION ALL SELECT 'ticket_show', dat, price_ticket FROM ticket_show
    UNION ALL SELECT 'payment_date', dat, price_ticket FROM payment_date
)
SELECT table_name, date_trunc('month', dat)::DATE AS month, count(*) AS n_rows, coalesce(sum(money), 0) AS amount,
       min(dat) AS first_dat, max(dat) AS last_dat
FROM exported GROUP BY ALL
