-- Each tag's last good line of the CSV export.
WITH split AS (
    SELECT linha, regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           list_transform(raw, lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM equipment_csv
    WHERE len(raw) = 10 AND array_to_string(raw, ',') = texto AND len(string_split(texto, '"')) % 2 = 1
)
SELECT fields[1] AS tag, fields[2] AS nome, fields[3] AS tipo, fields[4] AS unidade, fields[5] AS sistema,
       fields[6] AS criticidade, fields[7] AS fabricante, fields[8] AS modelo,
       try_cast(regexp_extract(fields[9], '^[+-]?\d+$') AS INT) AS potencia_kw,
       try_cast(regexp_extract(fields[10], '^\d{4}-\d\d-\d\d$') AS DATE) AS data_instalacao
FROM split
WHERE tag != 'tag' AND (fields[9] IS NULL) = (potencia_kw IS NULL) AND (fields[10] IS NULL) = (data_instalacao IS NULL)
QUALIFY linha = max(linha) OVER (PARTITION BY tag)
