SELECT id, numero, tipo, status, version, ordem_id, ordem_numero, ordem_titulo, equipamento_tag, unidade,
       solicitante_id, solicitante_nome, criada_em, aprovador_id, aprovador_nome, decidida_em, comentario_decisao,
       coalesce(list_filter(try(riscos ->> '$[*]'), lambda hazard: hazard IS NOT NULL), []) AS riscos,
       medidas_controle, validade_horas, validade_inicio, validade_fim, requer_loto IS TRUE AS requer_loto,
       (SELECT count(*) FROM lockouts WHERE permissao_id = p.id AND removido_em IS NULL) AS bloqueios_ativos
FROM {{described_permits}} p
