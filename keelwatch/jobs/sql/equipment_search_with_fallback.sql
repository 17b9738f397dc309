-- Without a serving copy or a term, the search lists the export.
SELECT 'CSV_LOCAL' AS fonte, tag, nome, unidade, potencia_kw FROM {{exported_machines}}
