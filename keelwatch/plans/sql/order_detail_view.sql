WITH padlocks AS (
    SELECT permissao_id,
           list({'id': l.id, 'cadeado_numero': cadeado_numero, 'aplicado_por_nome': nome, 'removido_em': removido_em}
                ORDER BY l.id) AS bloqueios
    FROM lockouts l JOIN people ON people.id = aplicado_por
    GROUP BY ALL
),
permits AS (
    SELECT ordem_id,
           list({'id': p.id, 'numero': numero, 'status': status, 'aprovador_nome': nome,
                 'requer_loto': requer_loto IS TRUE, 'bloqueios': coalesce(bloqueios, [])} ORDER BY p.id DESC) AS nested
    FROM work_permits p LEFT JOIN people ON people.id = aprovador_id LEFT JOIN padlocks ON permissao_id = p.id
    GROUP BY ALL
)
SELECT id, numero, status, coalesce(nested, []) AS permissoes FROM work_orders LEFT JOIN permits ON ordem_id = id
