SELECT label_theater AS company_label, dat
FROM representation JOIN theater_company ON id_theater = id_theater_company
QUALIFY rank() OVER (PARTITION BY id_theater ORDER BY dat) = 1 AND id_theater_hall <> id_theater
