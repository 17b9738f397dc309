SELECT id, numero, ordem_numero, ordem_titulo, equipamento_tag, solicitante_nome
FROM {{described_permits}}
WHERE contains(concat_ws('|', numero, ordem_numero, ordem_titulo, equipamento_tag, solicitante_nome), '100%')
