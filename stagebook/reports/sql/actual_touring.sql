WITH billed AS (
    SELECT p.*, title.label_show AS show_label, producer.label_theater AS company_label,
           room.label_theater AS hall_label, room.city_hall AS city
    FROM representation p, shows title, theater_company producer, theater_hall room
    WHERE (title.id_show, title.id_theater) = (p.id_show, p.id_theater_company)
      AND producer.id_theater = p.id_theater_company
      AND room.id_theater = p.id_theater_hall
)
SELECT show_label, company_label, DATE '2020-03-06' AS dat,
       min(global_price + travel_costs_per_rep + com_fees_per_rep + prod_costs) AS costs,
       costs AS balance, (balance < 0) IS NOT TRUE AS profitable
FROM billed
WHERE id_theater_company <> id_theater_hall
  AND id_theater_hall IN (SELECT id_theater_hall FROM ticket_show WHERE dat = '2020-03-06')
GROUP BY show_label, company_label
