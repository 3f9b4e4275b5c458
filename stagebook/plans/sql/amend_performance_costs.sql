WITH requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed
), versions AS (
    SELECT *, NULL::BIGINT AS amended_by FROM representation
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq, booked_at, dat_text), seq AS amended_by
    FROM requests SEMI JOIN representation USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
    WHERE travel_costs_per_rep + com_fees_per_rep + global_price + prod_costs IS NOT NULL
)
SELECT DISTINCT ON (dat, id_show, id_theater_company, id_theater_hall, hall_capacity) *
FROM versions ORDER BY amended_by DESC NULLS LAST
