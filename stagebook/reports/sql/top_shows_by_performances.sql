SELECT (row_number() OVER (ORDER BY count(*) DESC, label_show NULLS LAST))::INTEGER AS place,
       label_show AS show_label, count(*) AS performances
FROM shows JOIN representation USING (id_show)
WHERE id_theater = id_theater_company AND dat BETWEEN '2012-02-29' AND '2018-04-17'
GROUP BY label_show QUALIFY place <= 3
