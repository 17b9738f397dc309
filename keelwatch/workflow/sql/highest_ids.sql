-- What new ids count on from: the highest id or serial of a business number that is in use or referred to.
SELECT greatest(
           (SELECT greatest(0, max(id), max(try_cast(split_part(numero, '-', -1) AS BIGINT))) FROM work_orders),
           (SELECT max(ordem_id) FROM work_permits),
           (SELECT max(entidade_id) FROM status_history WHERE entidade = 'OS')
       ) AS orders,
       greatest(
           (SELECT greatest(0, max(id), max(try_cast(split_part(numero, '-', -1) AS BIGINT))) FROM work_permits),
           (SELECT max(permissao_id) FROM lockouts),
           (SELECT max(entidade_id) FROM status_history WHERE entidade = 'PT')
       ) AS permits,
       (SELECT greatest(0, max(id)) FROM lockouts) AS padlocks
