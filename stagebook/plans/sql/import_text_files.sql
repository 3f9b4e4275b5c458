-- Whatever the format, the loaded tables must have the control totals of the source tables.
WITH cells AS (
    SELECT 'theater_hall' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM theater_hall)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'theater_company' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM theater_company)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shows' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'theater_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM theater_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'donators' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM donators)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'donation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM donation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'representation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM representation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tickets' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payment_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM payment_date)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ticket_show' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_show)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('theater_hall', 'theater_company', 'shows', 'theater_customer', 'donators', 'donation',
                         'representation', 'tickets', 'payment_date', 'ticket_show')
)
SELECT unnest(['csv', 'json']) AS format, table_name, column_name, count(cells.table_name) AS n_rows,
       n_rows - count(cell) AS n_nulls,
       coalesce(sum(CASE data_type WHEN 'VARCHAR' THEN length(cell) WHEN 'DATE' THEN cell::DATE - DATE '1970-01-01'
                                   ELSE cell::DECIMAL(38, 2) END), 0) AS total
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
