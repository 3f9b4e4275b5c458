WITH accepted AS (SELECT * FROM donation SEMI JOIN donators USING (id_donator))
SELECT id_theater, count(price_donation) AS gifts, coalesce(sum(price_donation), 0) AS donated,
       budget + donated AS budget
FROM theater_company company LEFT JOIN accepted USING (id_theater) GROUP BY id_theater, company.budget
