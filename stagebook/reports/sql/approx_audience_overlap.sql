WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY hall) AS audience
    FROM (SELECT DISTINCT id_theater_hall AS hall, id_customer
          FROM ticket_show JOIN tickets USING (id_ticket, price_ticket, id_show) WHERE id_theater = id_theater_company)
    QUALIFY audience >= 20
)
SELECT a.hall AS hall_a, b.hall AS hall_b, a.audience AS audience_a, b.audience AS audience_b,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM visits a JOIN visits b ON a.id_customer = b.id_customer AND a.hall < b.hall
GROUP BY 1, 2, 3, 4
HAVING overlap >= 0.1
