WITH hazards AS (
    SELECT DISTINCT id, unnest(try(riscos ->> '$[*]')) AS risco FROM work_permits
)
SELECT tipo, risco, count(*) AS permissoes, count(*) FILTER (status = 'REJEITADA') AS rejeitadas
FROM work_permits p LEFT JOIN hazards h ON h.id = p.id AND risco IS NOT NULL
GROUP BY ALL
