WITH billed AS (
    SELECT p.*, title.label_show AS show_label, producer.label_theater AS company_label,
           room.label_theater AS hall_label, room.city_hall AS city
    FROM representation p, shows title, theater_company producer, theater_hall room
    WHERE (title.id_show, title.id_theater) = (p.id_show, p.id_theater_company)
      AND producer.id_theater = p.id_theater_company
      AND room.id_theater = p.id_theater_hall
)
SELECT translate(concat('La ville où joue la compagnie ', company_label, ' à la date ', strftime(dat, '%d-%m-%Y'),
                        ' est : ', city, ' . Le spectacle joué est : ', show_label), chr(13) || chr(10), '  ') AS line
FROM billed WHERE dat BETWEEN '2012-02-29' AND '2021-04-17' GROUP BY company_label, city, dat, show_label
