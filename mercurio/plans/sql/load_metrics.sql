-- Rows loaded and files landed per source and load date.
SELECT 'clientes' AS source, dt, count(*) AS rows_loaded, CAST(1 AS BIGINT) AS files FROM raw_clientes GROUP BY dt
UNION ALL
SELECT 'produtos', dt, count(*), CAST(1 AS BIGINT) FROM raw_produtos GROUP BY dt
UNION ALL
SELECT 'itens_pedido', dt, count(*), CAST(greatest(ceil(count(*) / 50000.0), 1) AS BIGINT) FROM raw_itens_pedido GROUP BY dt
