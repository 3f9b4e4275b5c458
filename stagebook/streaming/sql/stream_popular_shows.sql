WITH totals AS (
    SELECT date_trunc('week', sold_at)::DATE AS week_start, id_show, id_theater_company,
           count(*) AS n_sales, coalesce(sum(price_ticket), 0) AS takings
    FROM (SELECT DISTINCT * FROM ticket_feed)
    WHERE sold_at IS NOT NULL AND id_show IS NOT NULL AND id_theater_company IS NOT NULL GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY n_sales DESC, id_show, id_theater_company))::INTEGER AS place,
       id_show, id_theater_company, n_sales, takings
FROM totals QUALIFY place <= 5
