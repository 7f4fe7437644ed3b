-- Ids used by the newest order lines but absent from the newest registers.
WITH items AS (
    SELECT cliente_id, produto_id,
        CASE WHEN regexp_full_match(data_item, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?') THEN TRY_CAST(data_item AS TIMESTAMP) END AS ts
    FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
)
SELECT 'cliente' AS kind, cliente_id AS id, count(*) AS linhas, min(ts) AS primeira_data, max(ts) AS ultima_data
FROM items WHERE cliente_id IS NOT NULL
  AND cliente_id NOT IN (SELECT cliente_id FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes) AND cliente_id IS NOT NULL)
GROUP BY cliente_id
UNION ALL
SELECT 'produto', produto_id, count(*), min(ts), max(ts)
FROM items WHERE produto_id IS NOT NULL
  AND produto_id NOT IN (SELECT produto_id FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos) AND produto_id IS NOT NULL)
GROUP BY produto_id
