-- The exact number of readings and machines per unit and day, and per unit.
SELECT unidade, leitura_em::DATE AS data, count(*) AS leituras, count(DISTINCT tag) AS maquinas
FROM {{clean_readings}}
WHERE unidade IS NOT NULL
GROUP BY unidade, ROLLUP (data)
ORDER BY ALL
