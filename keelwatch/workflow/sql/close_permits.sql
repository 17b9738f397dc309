WITH judged AS (
    SELECT *, o.status = 'EM_EXECUCAO' AS moves,
           try_cast(round((epoch_us(recebido_em) - epoch_us(o.data_inicio)) / 36e6) / 100 AS DECIMAL(8, 2)) AS worked,
           CASE WHEN horas_indisponivel < 0 THEN 'invalid'
                WHEN early_refusal IS NOT NULL THEN early_refusal
                WHEN p.status != 'EM_EXECUCAO' THEN 'wrong_status'
                WHEN padlocked THEN 'locked' END AS refusal
    FROM {{permit_requests}}
    WHERE acao = 'encerrar'
),
settled AS {{settled_requests}}
SELECT request_id, resultado, p.version + 1 AS version, if(moves, 'CONCLUIDA', o.status) AS ordem_status,
       if(moves, recebido_em, o.data_conclusao) AS data_conclusao,
       if(moves, coalesce(horas_indisponivel, worked), o.horas_indisponivel) AS horas_indisponivel
FROM settled
WHERE resultado = 'applied'
UNION ALL BY NAME
SELECT request_id, resultado FROM settled WHERE resultado != 'applied'
