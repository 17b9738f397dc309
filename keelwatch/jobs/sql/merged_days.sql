-- The daily table `stored` after a run that computes `offered`.
SELECT unnest(if(
    s.tag IS NULL OR list_bool_or([
        s.vibracao_mm_s != o.vibracao_mm_s, s.temperatura_c != o.temperatura_c,
        s.pressao_bar != o.pressao_bar, s.corrente_a != o.corrente_a
    ]), o, s
))
FROM offered o LEFT JOIN stored s ON s.tag = o.tag AND s.data = o.data
