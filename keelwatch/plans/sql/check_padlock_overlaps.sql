WITH lasting AS (FROM lockouts WHERE removido_em IS NULL OR removido_em > aplicado_em)
SELECT later.id, later.permissao_id, cadeado_numero, later.aplicado_em, count(*) AS outros_bloqueios
FROM lasting later JOIN lasting earlier USING (cadeado_numero)
WHERE (earlier.aplicado_em, earlier.id) < (later.aplicado_em, later.id)
  AND (earlier.removido_em IS NULL OR earlier.removido_em > later.aplicado_em)
GROUP BY ALL
