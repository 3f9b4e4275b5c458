WITH requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed
)
SELECT seq, id_show, id_theater_company, dat,
       CASE WHEN EXISTS (FROM representation p WHERE p.dat = this.dat AND p.id_show = this.id_show
                                                 AND p.id_theater_company = this.id_theater_company) THEN 'schedule'
            WHEN seq > min(seq) OVER (PARTITION BY dat, id_show, id_theater_company) THEN 'request' END AS clashes_with,
       'show_taken' AS rule, -20002 AS error_code
FROM requests this WHERE dat IS NOT NULL AND id_show IS NOT NULL AND id_theater_company IS NOT NULL
QUALIFY clashes_with IS NOT NULL
