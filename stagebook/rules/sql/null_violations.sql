WITH lacking(table_name, seq, null_columns) AS (
    SELECT 'booking_feed', seq, concat_ws(',',
        if(dat IS NULL, 'dat', NULL), if(id_show IS NULL, 'id_show', NULL),
        if(id_theater_company IS NULL, 'id_theater_company', NULL),
        if(id_theater_hall IS NULL, 'id_theater_hall', NULL), if(hall_capacity IS NULL, 'hall_capacity', NULL))
    FROM booking_feed
    UNION
    SELECT 'ticket_feed', seq, concat_ws(',',
        if(sold_at IS NULL, 'sold_at', NULL), if(dat IS NULL, 'dat', NULL), if(id_ticket IS NULL, 'id_ticket', NULL),
        if(price_ticket IS NULL, 'price_ticket', NULL), if(id_show IS NULL, 'id_show', NULL),
        if(id_theater_company IS NULL, 'id_theater_company', NULL),
        if(id_theater_hall IS NULL, 'id_theater_hall', NULL), if(hall_capacity IS NULL, 'hall_capacity', NULL),
        if(id_customer IS NULL, 'id_customer', NULL))
    FROM ticket_feed
)
SELECT * FROM lacking WHERE null_columns <> ''
