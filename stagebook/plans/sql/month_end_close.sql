SELECT id_theater, count(DISTINCT last_day(dat)) AS months, coalesce(sum(price_ticket), 0) AS box_office,
       budget + box_office AS budget, greatest(budget_month, last_day(max(dat)) + 1) AS budget_month
FROM theater_company company LEFT JOIN ticket_show ON id_theater_hall = id_theater AND dat < '2022-01-01'
GROUP BY id_theater, company.budget, company.budget_month
