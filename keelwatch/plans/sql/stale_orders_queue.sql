SELECT row_number() OVER (ORDER BY atualizado_em, id)::INT AS posicao, id, status, unidade, equipamento_tag,
       atualizado_em, pt_ativa.id AS pt_id, pt_ativa.status AS pt_status
FROM {{open_orders}} LEFT JOIN {{permits_in_progress}} ON ordem_id = id
WHERE atualizado_em < TIMESTAMPTZ '2025-06-30 17:59:40Z'
QUALIFY posicao <= 10
