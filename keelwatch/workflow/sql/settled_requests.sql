-- The rows of `judged`, where of those without a `refusal` for one `contested` thing only the first is applied.
SELECT *, coalesce(refusal, if(request_id = min(request_id) OVER (PARTITION BY contested, refusal), 'applied', outrun))
              AS resultado
FROM judged
