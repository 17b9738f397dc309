SELECT linha, coluna, 'required' AS regra
FROM (
    UNPIVOT (SELECT linha, COLUMNS(* EXCLUDE (linha, data_inicio, data_conclusao, horas_indisponivel)) IS NULL
             FROM order_imports)
    ON COLUMNS(* EXCLUDE (linha)) INTO NAME coluna VALUE missing
)
WHERE missing
UNION ALL
SELECT linha, 'tipo', 'enum' FROM order_imports WHERE tipo NOT IN ('CORRETIVA', 'PREVENTIVA', 'PREDITIVA')
UNION ALL
SELECT linha, 'prioridade', 'enum' FROM order_imports WHERE prioridade NOT IN ('P1', 'P2', 'P3', 'P4')
UNION ALL
SELECT linha, 'status', 'enum' FROM order_imports
WHERE status NOT IN ('ABERTA', 'PLANEJADA', 'AGUARDANDO_PT', 'EM_EXECUCAO', 'CONCLUIDA', 'CANCELADA')
UNION ALL
SELECT linha, 'origem', 'enum' FROM order_imports WHERE origem NOT IN ('MANUAL', 'PREDITIVA_LAKEHOUSE')
UNION ALL
SELECT linha, 'titulo', 'length' FROM order_imports WHERE length(titulo) NOT BETWEEN 3 AND 200
UNION ALL
SELECT linha, 'horas_indisponivel', 'range' FROM order_imports
WHERE isnan(horas_indisponivel) OR horas_indisponivel < 0 OR horas_indisponivel > 999999.99
