-- Invalid customer, product and quantity rates of both order sources.
WITH items AS (%%stg_order_items%%),
bridge AS (SELECT DISTINCT cliente_id, cpf FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)),
prod AS (SELECT produto_id FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)),
api AS (
    SELECT b.cliente_id IS NOT NULL AS fk_cliente_valido, p.produto_id IS NOT NULL AS fk_produto_valido,
        a.quantidade IS NOT NULL AS quantidade_valida
    FROM (%%api_orders_latest%%) a LEFT JOIN bridge b ON a.cliente_id = b.cliente_id
    LEFT JOIN prod p ON a.produto_id = p.produto_id
),
agg AS (
    SELECT 'itens_pedido' AS source, count(*) AS n, count(*) FILTER (WHERE NOT fk_cliente_valido) AS c,
        count(*) FILTER (WHERE NOT fk_produto_valido) AS p, count(*) FILTER (WHERE NOT quantidade_valida) AS q FROM items
    UNION ALL
    SELECT 'pedidos_api', count(*), count(*) FILTER (WHERE NOT fk_cliente_valido),
        count(*) FILTER (WHERE NOT fk_produto_valido), count(*) FILTER (WHERE NOT quantidade_valida) FROM api
),
m AS (
    SELECT source, 'fk_cliente_invalido' AS metric, n, c AS k FROM agg
    UNION ALL SELECT source, 'fk_produto_invalido', n, p FROM agg
    UNION ALL SELECT source, 'quantidade_nula', n, q FROM agg
)
SELECT source, metric, CAST(n AS BIGINT) AS rows, CAST(k AS BIGINT) AS invalid,
    CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 END AS taxa_pct
FROM m
