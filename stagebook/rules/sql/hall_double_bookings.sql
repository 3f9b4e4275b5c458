WITH requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed
)
SELECT seq, id_theater_hall, dat,
       CASE WHEN EXISTS (FROM representation p WHERE p.dat = this.dat AND p.id_theater_hall = this.id_theater_hall)
                 THEN 'schedule'
            WHEN seq > min(seq) OVER (PARTITION BY dat, id_theater_hall) THEN 'request' END AS clashes_with,
       'hall_taken' AS rule, -20001 AS error_code
FROM requests this WHERE dat IS NOT NULL AND id_theater_hall IS NOT NULL
QUALIFY clashes_with IS NOT NULL
