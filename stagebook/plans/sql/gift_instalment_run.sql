WITH gifts AS (
    SELECT id_theater, budget_month AS start, price_donation, duration_donation
    FROM donation JOIN theater_company USING (id_theater) SEMI JOIN donators USING (id_donator)
    WHERE price_donation IS NOT NULL AND budget_month IS NOT NULL
    UNION ALL
    SELECT id_theater, given_at::DATE, price_donation, duration_donation
    FROM donation_feed SEMI JOIN theater_company USING (id_theater) SEMI JOIN donators USING (id_donator)
         ANTI JOIN donation USING (id_donator, id_theater)
    WHERE given_at IS NOT NULL AND price_donation IS NOT NULL AND coalesce(duration_donation, 0) BETWEEN -9999 AND 9999
    QUALIFY row_number() OVER (PARTITION BY id_donator, id_theater ORDER BY seq) = 1
), instalments AS (
    SELECT id_theater, price_donation, (start + to_months(later::INTEGER))::DATE AS dat, dat <= DATE '2023-01-01' AS due
    FROM (SELECT *, unnest(range(greatest(duration_donation, 1))) AS later FROM gifts)
)
SELECT id_theater, count(*) FILTER (due) AS instalments, coalesce(sum(price_donation) FILTER (due), 0) AS credited,
       coalesce(sum(price_donation) FILTER (NOT due), 0) AS outstanding, budget + credited AS budget,
       greatest(budget_month, max(dat) FILTER (due)) AS budget_month
FROM theater_company company LEFT JOIN instalments USING (id_theater)
GROUP BY id_theater, company.budget, company.budget_month
