-- One row per byte, with the fifty bytes that start there.
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
bytes AS (
    SELECT doc_id, place, data[place:place + 49] AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
),
starts AS (SELECT *, octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats FROM bytes),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM starts),
edges AS (SELECT *, gone > lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS begins FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (begins) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(ahead[1:1]), '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
