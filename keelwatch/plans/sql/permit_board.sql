WITH cards AS (
    SELECT p.id, unidade, p.numero,
           CASE WHEN p.status = 'SOLICITADA' THEN 'solicitadas' WHEN p.status = 'APROVADA' THEN 'aprovadas'
                WHEN p.status = 'EM_EXECUCAO' THEN 'execucao'
                WHEN p.status IN ('ENCERRADA', 'REJEITADA', 'CANCELADA') THEN 'finalizadas' END AS coluna,
           epoch_us(coalesce(decidida_em, criada_em)) AS decided,
           CASE coluna WHEN 'solicitadas' THEN epoch_us(criada_em) WHEN 'aprovadas' THEN decided
                       WHEN 'execucao' THEN epoch_us(validade_fim) ELSE -decided END AS turn
    FROM work_permits p JOIN work_orders o ON o.id = ordem_id
)
SELECT id, unidade, coluna, row_number() OVER (lane ORDER BY turn NULLS FIRST, id DESC)::INT AS posicao, numero,
       count(*) OVER lane AS total_coluna
FROM cards
WHERE coluna IS NOT NULL
WINDOW lane AS (PARTITION BY unidade, coluna)
QUALIFY coluna != 'finalizadas' OR posicao <= 12
