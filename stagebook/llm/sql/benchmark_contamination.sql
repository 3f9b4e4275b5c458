WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), numbered AS MATERIALIZED (
    FROM texts
), windows AS (
    SELECT DISTINCT item_id, size, words[first:first + size - 1] AS phrase
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS first
          FROM numbered WHERE item_id IS NOT NULL AND len(words) > 0)
), positions AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM numbered WHERE item_id IS NULL
), following AS (
    SELECT number, first, list(word) OVER (PARTITION BY number ORDER BY first ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
           AS ahead
    FROM positions
), hits AS (
    SELECT number, item_id, unnest(range(first, first + size)) AS hit
    FROM (SELECT number, first, ahead[:size] AS phrase FROM following, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (phrase)
), totals AS (
    SELECT number, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM numbered LEFT JOIN totals USING (number)
WHERE item_id IS NULL
