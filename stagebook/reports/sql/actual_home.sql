WITH billed AS (
    SELECT p.*, title.label_show AS show_label, producer.label_theater AS company_label,
           room.label_theater AS hall_label, room.city_hall AS city
    FROM representation p, shows title, theater_company producer, theater_hall room
    WHERE (title.id_show, title.id_theater) = (p.id_show, p.id_theater_company)
      AND producer.id_theater = p.id_theater_company
      AND room.id_theater = p.id_theater_hall
), grouped AS (
    SELECT show_label, company_label, seat.dat, sum(price_ticket) AS income, com_fees_per_rep + prod_costs AS costs
    FROM billed JOIN ticket_show seat USING (id_theater_hall)
    WHERE billed.id_theater_company = id_theater_hall AND seat.dat = '2019-07-23'
    GROUP BY show_label, company_label, seat.dat, com_fees_per_rep, prod_costs
)
SELECT *, income + costs AS balance, (balance < 0) IS NOT TRUE AS profitable FROM grouped
QUALIFY row_number() OVER (PARTITION BY show_label, company_label ORDER BY costs NULLS LAST, income) = 1
