WITH keys(check_name, key_value) AS (
    SELECT 'hall_id', id_theater::VARCHAR FROM theater_hall
    UNION ALL SELECT 'hall_label', label_theater FROM theater_hall
    UNION ALL SELECT 'company_label', label_theater FROM theater_company
    UNION ALL SELECT 'donor_label', label_donator FROM donators
    UNION ALL SELECT 'ticket', id_ticket || '|' || id_show || '|' || id_theater FROM tickets
    UNION ALL
    SELECT 'performance', dat || '|' || id_show || '|' || id_theater_company || '|' || id_theater_hall
    FROM representation
    UNION ALL
    SELECT 'new_ticket', id_ticket || '|' || price_ticket || '|' || id_show || '|' || id_theater_company
    FROM (SELECT DISTINCT * FROM ticket_feed)
    UNION ALL
    SELECT 'new_performance',
           dat || '|' || id_show || '|' || id_theater_company || '|' || id_theater_hall || '|' || hall_capacity
    FROM (SELECT DISTINCT * FROM booking_feed)
)
SELECT *, count(*) AS n_rows FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
