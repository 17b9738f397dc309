SELECT termo, row_number() OVER (PARTITION BY termo ORDER BY data_abertura DESC, id DESC)::INT AS posicao,
       id, numero, titulo, data_abertura
FROM unnest(['vibração', 'vazamento', 'filtro', 'rolamento', 'calibração', 'turbogerador']) terms (termo)
JOIN work_orders ON contains(lower(titulo), termo)
QUALIFY posicao <= 50
