-- A key is compared as text, which is null if any of its parts is.
WITH all_rows(table_name, is_stored, content, key) AS (
    SELECT 'theater_hall', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_theater || '/' || hall_capacity
    FROM (SELECT *, true AS is_stored FROM theater_hall) t
    UNION ALL
    SELECT 'theater_company', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_theater::VARCHAR
    FROM (SELECT *, true AS is_stored FROM theater_company) t
    UNION ALL
    SELECT 'shows', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_show || '/' || id_theater
    FROM (SELECT *, true AS is_stored FROM shows) t
    UNION ALL
    SELECT 'theater_customer', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_customer || '/' || status
    FROM (SELECT *, true AS is_stored FROM theater_customer) t
    UNION ALL
    SELECT 'donators', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_donator::VARCHAR
    FROM (SELECT *, true AS is_stored FROM donators) t
    UNION ALL
    SELECT 'donation', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_donator || '/' || id_theater
    FROM (SELECT *, true AS is_stored FROM donation
          UNION ALL
          SELECT * EXCLUDE (seq, given_at), false FROM donation_feed) t
    UNION ALL
    SELECT 'representation', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           dat || '/' || id_show || '/' || id_theater_company || '/' || id_theater_hall || '/' || hall_capacity
    FROM (SELECT *, true AS is_stored FROM representation
          UNION ALL
          SELECT * EXCLUDE (seq, booked_at) REPLACE (
                     CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                          THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat), false
          FROM booking_feed) t
    UNION ALL
    SELECT 'tickets', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           id_ticket || '/' || price_ticket || '/' || id_show || '/' || id_theater
    FROM (SELECT *, true AS is_stored FROM tickets
          UNION ALL
          SELECT id_ticket, label_ticket, price_ticket, id_show, id_theater_company, id_customer, status_customer, false
          FROM ticket_feed) t
    UNION ALL
    SELECT 'payment_date', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           dat || '/' || id_ticket || '/' || price_ticket || '/' || id_show || '/' || id_theater
    FROM (SELECT *, true AS is_stored FROM payment_date
          UNION ALL
          SELECT sold_at::DATE, id_ticket, price_ticket, id_show, id_theater_company, false FROM ticket_feed) t
    UNION ALL
    SELECT 'ticket_show', is_stored, json_merge_patch(to_json(t), '{"is_stored": null}'),
           dat || '/' || id_ticket || '/' || price_ticket || '/' || id_show || '/' || id_theater_company
               || '/' || id_theater_hall || '/' || hall_capacity
    FROM (SELECT *, true AS is_stored FROM ticket_show
          UNION ALL
          SELECT dat, id_ticket, price_ticket, id_show, id_theater_company, id_theater_hall, hall_capacity, false
          FROM ticket_feed) t
), audits AS (
    FROM unnest(['stored', 'appended']) stages(stage),
         unnest(['theater_hall', 'theater_company', 'shows', 'theater_customer', 'donators', 'donation',
                 'representation', 'tickets', 'payment_date', 'ticket_show']) names(table_name)
), per_key AS (
    SELECT stage, table_name, key, count(*) AS n, count(DISTINCT content::VARCHAR) AS versions
    FROM audits JOIN all_rows USING (table_name) WHERE is_stored OR stage = 'appended' GROUP BY ALL
)
SELECT stage, table_name, coalesce(sum(n), 0) AS n_rows, coalesce(sum(n) FILTER (key IS NULL), 0) AS null_key_rows,
       count(key) AS n_keys, count(key) FILTER (n > 1) AS repeated_keys,
       count(key) FILTER (versions > 1) AS conflicting_keys
FROM audits LEFT JOIN per_key USING (stage, table_name)
GROUP BY stage, table_name
