WITH trends AS (
    SELECT tag, list(struct_pack(data, vibracao_mm_s, temperatura_c, pressao_bar, corrente_a) ORDER BY data) AS days
    FROM {{daily_means}}
    GROUP BY tag
),
history AS (
    SELECT equipamento_tag AS tag,
           list(struct_pack(id, numero, status, data_abertura) ORDER BY data_abertura DESC, id DESC) AS orders
    FROM work_orders
    GROUP BY ALL
)
SELECT tag, nome, unidade, coalesce(days, []) AS tendencia, coalesce(orders[:20], []) AS ordens
FROM equipment LEFT JOIN trends USING (tag) LEFT JOIN history USING (tag)
