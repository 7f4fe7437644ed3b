-- Loaded rows per raw partition against the reported counts.
WITH loaded AS (
    SELECT 'clientes' AS source, dt, count(*) AS n FROM raw_clientes GROUP BY dt
    UNION ALL SELECT 'produtos', dt, count(*) FROM raw_produtos GROUP BY dt
    UNION ALL SELECT 'itens_pedido', dt, count(*) FROM raw_itens_pedido GROUP BY dt
),
rep AS (
    SELECT source, dt, sum(rows_reported) AS r, count(*) AS f FROM load_reports
    WHERE source IN ('clientes', 'produtos', 'itens_pedido') GROUP BY source, dt
)
SELECT coalesce(l.source, r.source) AS source, coalesce(l.dt, r.dt) AS dt,
    CAST(coalesce(l.n, 0) AS BIGINT) AS rows_loaded, CAST(r.r AS BIGINT) AS rows_reported,
    CAST(coalesce(r.f, 0) AS BIGINT) AS files_reported,
    coalesce(r.r IS NOT NULL AND r.r = coalesce(l.n, 0), false) AS passed
FROM loaded l FULL OUTER JOIN rep r ON l.source = r.source AND l.dt = r.dt
