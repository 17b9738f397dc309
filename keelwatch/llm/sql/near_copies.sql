-- The smallest id that each document reaches over pairs whose multisets of shingles overlap in 0.8 of their union.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words, greatest(len(words) - 4, 1) AS size
    FROM documents
),
bags AS (
    SELECT doc_id, size, words[start:start + 4] AS shingle, count(*) AS weight
    FROM (SELECT *, unnest(range(1, size + 1)) AS start FROM texts)
    GROUP BY ALL
),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM bags one JOIN bags other USING (shingle)
    GROUP BY one.doc_id, other.doc_id
    HAVING 9 * sum(least(one.weight, other.weight)) >= 4 * any_value(one.size + other.size)
),
reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id
