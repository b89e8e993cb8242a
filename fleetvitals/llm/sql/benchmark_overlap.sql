-- Every window of every document, compared with every window of the benchmark as text.
WITH texts AS (
    SELECT doc_id, regexp_extract_all({ascii_lower: coalesce(text, '')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({ascii_lower: text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM items WHERE len(words) > 0
), text_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), text_windows AS (
    SELECT doc_id, place, array_to_string(ahead[:width], ' ') AS phrase
    FROM (SELECT doc_id, place,
                 list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
          FROM text_words),
         (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit_place
    FROM text_windows JOIN item_windows USING (phrase)
), findings AS (
    SELECT doc_id, count(DISTINCT hit_place) AS hits, list_sort(list(DISTINCT item)) AS found FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN findings USING (doc_id)
