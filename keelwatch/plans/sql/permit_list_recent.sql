SELECT row_number() OVER (ORDER BY criada_em DESC, id DESC)::INT AS posicao, id, numero, status, criada_em,
       ordem_numero, equipamento_tag, unidade, solicitante_nome, aprovador_nome
FROM {{described_permits}}
WHERE criada_em > TIMESTAMPTZ '2025-05-31 18:00:00Z' OR status IN ('SOLICITADA', 'APROVADA', 'EM_EXECUCAO')
QUALIFY posicao <= 200
