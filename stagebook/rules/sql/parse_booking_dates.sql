WITH requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed
)
SELECT seq, dat_text, dat,
       CASE WHEN dat IS NOT NULL THEN 'ok'
            WHEN dat_text IS NULL THEN 'missing'
            WHEN dat_text GLOB '[0-9][0-9]-[0-9][0-9]-[0-9][0-9][0-9][0-9]' THEN 'impossible'
            ELSE 'malformed' END AS state
FROM requests
