-- The readings that name a machine and a time.
SELECT * FROM {{finite_telemetry}} WHERE tag IS NOT NULL AND leitura_em IS NOT NULL
