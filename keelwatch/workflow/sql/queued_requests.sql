-- Each request once, with the role of its sender if that is an active person.
SELECT DISTINCT r.*, papel FROM app_requests r LEFT JOIN people ON id = usuario_id AND ativo
