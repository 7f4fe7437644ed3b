-- Each register load against every customer version, and against the documents it holds.
WITH history AS (%%customer_history_scd2%%),
loads AS (SELECT DISTINCT dt FROM raw_clientes)
SELECT l.dt,
    count(*) FILTER (WHERE h.valid_from = l.dt) AS opened,
    count(*) FILTER (WHERE h.valid_to = l.dt) AS closed,
    count(*) FILTER (WHERE h.valid_from < l.dt AND (h.valid_to IS NULL OR h.valid_to > l.dt)) AS unchanged,
    count(*) FILTER (WHERE h.valid_from < l.dt AND (h.valid_to IS NULL OR h.valid_to > l.dt) AND NOT p.present) AS missing
FROM loads l CROSS JOIN history h
LEFT JOIN (SELECT DISTINCT dt, coalesce('V' || cpf, 'N') AS k, true AS present FROM raw_clientes) q
    ON q.dt = l.dt AND q.k = coalesce('V' || h.cpf, 'N')
CROSS JOIN LATERAL (SELECT coalesce(q.present, false) AS present) p
GROUP BY l.dt
