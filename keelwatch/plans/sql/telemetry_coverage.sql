WITH calendar AS (SELECT tag, DATE '2025-06-01' + unnest(range(30))::INT AS data FROM equipment),
days AS (
    SELECT calendar.tag, data, count(DISTINCT leitura_em) AS instantes, count(leitura_em) - instantes AS repetidas
    FROM calendar LEFT JOIN telemetry ON telemetry.tag = calendar.tag AND leitura_em::DATE = data
    GROUP BY calendar.tag, data
)
SELECT days.*, (days.data - coalesce(heard.data, DATE '2025-05-31'))::INT AS dias_sem_dados
FROM days ASOF LEFT JOIN (FROM days WHERE instantes > 0) heard ON heard.tag = days.tag AND days.data >= heard.data
