-- Every window of every item, against every stretch of as many words in every document.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS (
    SELECT item_id, words[start:start + 12] AS phrase
    FROM texts, range(1, greatest(len(words) - 12, 1) + 1) AS starts (start)
    WHERE doc_id IS NULL AND len(words) > 0
),
places AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
        AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[:len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id::VARCHAR, ',' ORDER BY hits.item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
