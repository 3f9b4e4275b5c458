WITH billed AS (
    SELECT p.*, title.label_show AS show_label, producer.label_theater AS company_label,
           room.label_theater AS hall_label, room.city_hall AS city
    FROM representation p, shows title, theater_company producer, theater_hall room
    WHERE (title.id_show, title.id_theater) = (p.id_show, p.id_theater_company)
      AND producer.id_theater = p.id_theater_company
      AND room.id_theater = p.id_theater_hall
)
SELECT id_theater_company AS id_theater, company_label FROM billed WHERE id_theater_company <> id_theater_hall
EXCEPT
SELECT id_theater_company, company_label FROM billed WHERE id_theater_company = id_theater_hall
